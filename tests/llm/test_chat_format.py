"""Chat layouts, marks and digests; all conversations are made up."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from gwasflow.llm import chat_format as cf


def test_layouts_become_turns(spark):
    turns = [("user", "Hi"), ("assistant", "Hello")]
    records = [
        ({"messages": [{"role": r, "content": t} for r, t in turns], "id": 5}, turns),
        ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, turns),
        ({"prompt": "Hi", "response": "Hello", "meta": {"prompts": 1}}, turns),
        ({"system": "Be brief", "prompt": "Hi", "completion": "Hello"}, [("system", "Be brief"), *turns]),
        ({"question": "Hi", "answer": None}, [("user", "Hi"), ("assistant", "")]),
        ({"instruction": "Add", "input": "1 2", "output": "3"}, [("user", "Add\n\n1 2"), ("assistant", "3")]),
        ({"instruction": "Add", "output": "3"}, [("user", "Add"), ("assistant", "3")]),
        ({"prompt": "Hi"}, None), ({"text": "Hi"}, None), ([1], None),
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(records)] + [(90, None), (91, "{")], "id int, record string")
    out = {r.id: r.turns and [tuple(t) for t in r.turns] for r in rows.select("id", cf.canonical_turns(F.col("record")).alias("turns")).collect()}
    assert out == {i: t for i, (_, t) in enumerate(records)} | {90: None, 91: None}


def test_output_reads_back_exactly(spark):
    rng = random.Random(8)
    pieces = ["</turn>", "<turn ", "<turn user>\n", "\\", "\n", ">", "a", "é🙂", "### Assistant:", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "tool >\n", None]), "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(99, 0, "assistant", None), (98, 0, "user", "long " * 50_000), (97, 3, "user", "same"), (97, 3, "user", "same")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    out = {r.conv_id: r for r in cf.conversation_digests(table).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(text for role, text in turns if role == "assistant")
        got = out[conv]
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got.formatted_chars > sum(len(t) for _, t in turns)
    assert len(out) == len({r[0] for r in rows})
    assert cf.conversation_digests(table.limit(0)).count() == 0
