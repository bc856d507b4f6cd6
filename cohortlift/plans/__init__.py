"""The daily lift jobs and their reports, composed from the operators."""
