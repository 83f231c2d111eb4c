import hashlib
import random
from collections import defaultdict

from cadastro.llm.chat_format import digest_examples, expand_replies


def made_up_conversations(seed=6):
    """Invented turns full of control strings, for the test only."""
    r = random.Random(seed)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "<\\", "[\\", "[n", "\n", "n", " ok ", "é🙂", ""]
    rows = []
    for conv in [*range(60), None]:
        for turn in range(r.randrange(1, 9)):
            role = r.choice(["user", "assistant", "assistant", "system", None, "to\nol[<\\"])
            rows.append((conv, r.choice([turn, turn, None]), role, r.choice([None, "".join(r.choices(bits, k=r.randrange(9)))])))
    return rows + rows[:5]


def test_turns_and_replies_read_back(spark):
    rows = made_up_conversations()
    conversations = defaultdict(list)
    for i, (conv, turn, role, text) in enumerate(rows):
        conversations[(None, i) if conv is None else conv].append((turn is not None, turn or 0, role or "", text or ""))
    expected = {}
    for conv, turns in conversations.items():
        turns.sort()
        told = "".join(f"{r}\n{t}\n" for *_, r, t in turns)
        trained = "".join(t for *_, r, t in turns if r == "assistant")
        expected[conv] = (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    examples = expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).cache()
    got = digest_examples(examples).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got if r.conv_id is not None} == {c: e for c, e in expected.items() if isinstance(c, int)}
    # Rows without an id are conversations of one turn.
    assert sorted(tuple(r)[1:5] for r in got if r.conv_id is None) == sorted(e for c, e in expected.items() if isinstance(c, tuple))
    for e in examples.collect():
        assert e.text.count("<s>") == e.text.count("</s>") == e.example and "[INST]" not in e.text


def test_every_reply_has_all_turns_before_it(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b<"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    out = sorted(map(tuple, expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()))
    first = "<s>user\na</s><s>assistant\nb<\\</s>"
    second = first + "<s>user\nc</s><s>assistant\nd</s>"
    assert out == [(1, 2, first, len(first) - 7, 3), (1, 4, second, len(second) - 5, 1), (1, 5, second + "<s>user\ne</s>", 0, 0)]


def test_empty_table(spark):
    assert digest_examples(expand_replies(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
