"""Roles recovered from made-up transcripts, long ones included."""

from __future__ import annotations

import random

from cohortlift.llm.chat_transcripts import fit_roles, parse_transcripts


def made_up(conv_ids: range, turns: int, seed: int) -> list[tuple]:
    """Made-up chat turns with varied markers; a tenth of the turns have none."""
    rng = random.Random(seed)
    rows = []
    for conv in conv_ids:
        marks = rng.choice([("User: ", "Assistant: "), ("Human: ", "AI: "), ("**Q**: ", "**A**: ")])
        line_no = 0
        for turn in range(turns):
            user = turn % 2 == 0
            for k in range(1 if user else rng.randrange(1, 4)):
                mark = marks[turn % 2] if k == 0 and rng.random() < 0.9 else ""
                line = mark + ("could you help?" if user else "certainly this is a longer answer to what was asked " * 2)
                rows.append((conv, line_no, line, "user" if user else "assistant", k == 0))
                line_no += 1
    return rows


def test_held_out_transcripts(spark):
    schema = "conv_id long, line_no long, line string, role string, begins boolean"
    model = fit_roles(spark.createDataFrame(made_up(range(60), 8, 1), schema))
    rows = made_up(range(100, 140), 8, 2) + made_up(range(200, 201), 900, 3)
    turns = parse_transcripts(spark.createDataFrame(rows, schema), model).collect()
    said = {(r.conv_id, r.turn): r for r in turns}
    wanted: dict[int, list[str]] = {}
    for conv, _, _, role, begins in rows:
        if begins:
            wanted.setdefault(conv, []).append(role)
    right = sum(said[conv, k].role == role for conv, roles in wanted.items() for k, role in enumerate(roles) if (conv, k) in said)
    assert right >= 0.95 * sum(map(len, wanted.values()))
    assert said[100, 0].text == "could you help?"
    assert said[100, 0].rendered == "<|user|>\ncould you help?\n<|end|>\n"
    odd = spark.createDataFrame([(1, 0, None, None, None), (2, 0, "", None, None)], schema)
    assert len(parse_transcripts(odd, model).collect()) == 2
    assert parse_transcripts(odd.limit(0), model).collect() == []
