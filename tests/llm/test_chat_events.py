"""Event logs, all made up for the test, folded, formatted and read back."""

from hypothesis import given
from hypothesis import strategies as st

from logflow.llm import chat_events as ce

SCHEMA = "conv_id long, seq long, message long, kind string, role string, text string, mask string"
texts = st.text(st.sampled_from("<|\\>turnex d/é"), max_size=40)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|turn|>"]), texts)))
def test_every_text_comes_back(messages):
    formatted, mask = ce.render(messages)
    assert ce.read_turns(formatted) == messages
    assert ce.learnt_text(formatted, mask) == "".join(t for role, t in messages if role == "assistant")


def test_logs_fold_to_final_messages(spark):
    log = [
        (1, 1, 1, "start", "user", None),
        (1, 2, 1, "delta", None, "Helo"),
        (1, 3, 1, "edit", None, "Hello"),
        (1, 4, 1, "delta", None, " there<|end|>"),
        (1, 5, 2, "start", "assistant", None),
        (1, 6, 2, "delta", None, "bad draft"),
        (1, 7, 2, "regenerate", None, None),
        (1, 8, 2, "delta", None, "Good "),
        (1, 9, 2, "delta", None, None),
        (1, 10, 2, "delta", None, "answer"),
        (2, 1, 1, "start", None, None),
        (3, 1, 1, "start", "assistant", None),
        (3, 2, 1, "delta", None, "x" * 100_000),
    ]
    events = spark.createDataFrame([(*e, "other") for e in reversed(log)], SCHEMA)
    found = {r.conv_id: (ce.read_turns(r.formatted), ce.learnt_text(r.formatted, r["mask"])) for r in ce.formatted_conversations(events).collect()}
    assert found == {
        1: ([("user", "Hello there<|end|>"), ("assistant", "Good answer")], "Good answer"),
        2: ([("", "")], ""),
        3: ([("assistant", "x" * 100_000)], "x" * 100_000),
    }
    assert ce.conversation_digests(events.limit(0)).count() == 0


def test_events_delivered_twice_count_once(spark):
    log = [(1, 1, 1, "start", "assistant", None), (1, 2, 1, "delta", None, "draft"), (1, 3, 1, "edit", None, "ha"), (1, 4, 1, "delta", None, "ha")]
    events = spark.createDataFrame([(*e, "other") for e in log + log[1:]], SCHEMA)
    [r] = ce.formatted_conversations(events).collect()
    assert ce.read_turns(r.formatted) == [("assistant", "haha")] and ce.learnt_text(r.formatted, r["mask"]) == "haha"


def test_events_with_one_sequence_number(spark):
    """They follow the order of kind and text: delta, edit, regenerate."""
    log = [
        (1, 1, 1, "delta", None, "old"), (1, 1, 1, "edit", None, "new"), (1, 2, 1, "delta", None, "!"),
        (2, 1, 1, "edit", None, "B"), (2, 1, 1, "edit", None, "A"),
        (3, 1, 1, "regenerate", None, None), (3, 1, 1, "edit", None, "gone"), (3, 1, 1, "delta", None, "gone"),
    ]
    found = ce.final_messages(spark.createDataFrame([(*e, "other") for e in log], SCHEMA)).collect()
    assert {r.conv_id: r.text for r in found} == {1: "new!", 2: "B", 3: ""}
