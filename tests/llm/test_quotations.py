"""Tests for reconstructing conversation threads from quoted text. All messages and names are synthetic."""

from corate.llm import quotations
from corate.llm.quotations import thread_messages, build_transcripts
from tests.llm.samples import create_docs_df, prose
from tests.samples import collect_sorted

SCHEMA = "message_id bigint, sent_at bigint, role string, text string"


def test_builds_reply_tree_from_nested_rewrapped_and_partial_quotes(spark):
    messages = [
        (10, 1, "ana", "The boiler leaks at the lower valve. What can I do?"),
        (
            11,
            2,
            "bo",
            "Ana wrote:\n\n> the boiler LEAKS at\r\n> the lower valve!\n\nClose the inlet first.",
        ),
        (
            12,
            4,
            "ana",
            "Done, thanks.\n> Ana wrote:\n> > What can I do?\n> Close the inlet first.",
        ),
        (13, 3, "cy", "Anyone for chess?\nAs Bo wrote:\nsoon. 2 > 1"),
        (14, 5, "dee", ">> What can I do?\n> A message that was lost.\nCall someone."),
    ]
    threaded = thread_messages(create_docs_df(spark, messages, SCHEMA))
    assert collect_sorted(threaded) == [
        (1, 0, 0, 10, None, "ana", messages[0][3], 0),
        (1, 1, 1, 11, 10, "bo", "Close the inlet first.", 1),
        (1, 2, 1, 14, 10, "dee", "Call someone.", 2),
        (1, 3, 2, 12, 11, "ana", "Done, thanks.", 2),
        (3, 0, 0, 13, None, "cy", messages[3][3], 0),
    ]
    parts = collect_sorted(
        build_transcripts(threaded, max_turns=3).selectExpr(
            "conversation", "part", "turns.role"
        )
    )
    assert parts == [(1, 0, ["ana", "bo", "dee"]), (1, 1, ["ana"]), (3, 0, ["cy"])]


def test_common_quote_resolves_to_latest_preceding_source_in_scope(spark, monkeypatch):
    monkeypatch.setattr(quotations, "STRETCH_MESSAGES", 4)
    texts = {
        n: "Good morning." if n % 13 in (2, 3) else "> Good morning.\nHello."
        for n in range(40)
    }
    messages = create_docs_df(
        spark, [(n, n, f"board {n % 2}", text) for n, text in texts.items()], SCHEMA
    )
    source_ids = [n for n, text in texts.items() if text == "Good morning."]
    assert collect_sorted(
        thread_messages(messages, scope="role"), "message_id", "parent_id"
    ) == [
        (
            n,
            (
                None
                if n in source_ids
                else max(
                    (i for i in source_ids if i < n and i % 2 == n % 2), default=None
                )
            ),
        )
        for n in texts
    ]


def test_long_reply_chain_forms_one_conversation(spark, tiny_limits):
    messages = [(n, 0, "user", f"> Step {n - 1}.\nStep {n}.") for n in range(12)]
    threaded = thread_messages(create_docs_df(spark, messages, SCHEMA))
    expected = [(1, n, n, f"Step {n}.") for n in range(12)]
    assert (
        collect_sorted(threaded, "conversation", "position", "depth", "text")
        == expected
    )


def test_handles_edge_case_messages(spark):
    long_text = "\n".join(f"{prose(n, 8)}." for n in range(8000))
    messages = [
        *[
            (1, 1, None, None),
            (2, 1, "a", ""),
            (3, 2, "a", "Myself.\n> Myself."),
            (3, 2, "a", "Myself.\n> Myself."),
        ],
        *[
            (None, 3, "a", long_text),
            (4, None, "b", f"{'>' * 5000} {long_text.splitlines()[-1]}"),
        ],
    ]
    assert collect_sorted(thread_messages(create_docs_df(spark, messages, SCHEMA))) == [
        (1, 0, 0, 1, None, None, "", 0),
        (2, 0, 0, 2, None, "a", "", 0),
        (3, 0, 0, 3, None, "a", "Myself.", 1),
        (4, 0, 0, None, None, "a", long_text, 0),
        (4, 1, 1, 4, None, "b", "", 5000),
    ]
