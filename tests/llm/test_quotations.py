"""Test linking replies to the messages they quote. All messages are synthetic."""

from tests.support import create_df, to_sorted_rows
from tillbook.llm.quotations import build_chat_examples, parse_message, thread_messages
from tillbook.llm.tables import SCHEMAS


def test_parse_message_strips_quotes_and_attribution_lines():
    text = "Kim wrote:\r\n\r\n> Lee wrote:\r\n> > Old.\r\n> Newer.\r\nMine, as 2 > 1.\r\nI wrote:"
    unquoted_text, passages = parse_message(text)
    assert unquoted_text == "Mine, as 2 > 1.\nI wrote:"
    assert [(level, chars) for level, _, chars in passages if level] == [(1, 5), (2, 3)]


def test_parse_message_handles_empty_and_deeply_nested_messages():
    assert (
        parse_message(None) == parse_message("") == parse_message(">\n> >") == ("", [])
    )
    assert parse_message("> " * 100_000 + "deep")[1][0][0] == 100_000


def test_threads_messages_in_reply_order(spark):
    question = "Which lamp is best? I read at night."
    rows = [
        (1, 0, "ana", question),
        (1, 1, "bo", "Is the shop open on Sunday?"),
        (1, 2, "cy", "Ana wrote:\n> WHICH lamp\n> is best?\nThe green one."),
        (1, 3, "di", "It is closed."),
        (1, 4, "bo", ">> Is the shop open on Sunday?\n> It is closed.\nA pity."),
        (1, 5, "ana", "> The green one.\n> A pity.\nThanks!"),
        (1, 5, "ana", "> The green one.\n> A pity.\nThanks!"),
        (1, 6, "di", "> Said only later.\n> Never said."),
        (1, None, None, "Said only later."),
        (2, 0, "bo", f"> {question}\nAnother conversation."),
        (None, 0, "ana", None),
        (None, 0, "bo", "A tie."),
        (None, 1, "cy", "> A tie.\nIndeed."),
    ]
    messages_df = create_df(spark, SCHEMAS["conversations"], rows).selectExpr(
        "*", "7 message", "7 depth"
    )
    assert to_sorted_rows(thread_messages(messages_df)) == [
        (1, 0, 0, "ana", question, None, 0, 0),
        (1, 1, 2, "cy", "The green one.", 0, 0, 1),
        (1, 2, 5, "ana", "Thanks!", 2, 0, 2),
        (1, 3, 1, "bo", "Is the shop open on Sunday?", None, 1, 0),
        (1, 4, 3, "di", "It is closed.", 1, 1, 1),
        (1, 5, 4, "bo", "A pity.", 3, 1, 2),
        (1, 6, 6, "di", "", None, 6, 0),
        (1, 7, None, None, "Said only later.", None, None, 0),
        (2, 0, 0, "bo", "Another conversation.", None, 0, 0),
        (None, 0, 0, "ana", "", None, 0, 0),
        (None, 1, 0, "bo", "A tie.", None, 0, 0),
        (None, 2, 1, "cy", "Indeed.", 0, 0, 1),
    ]


def test_threading_handles_deep_reply_chains_and_high_fan_out(spark):
    parents = {turn: turn - 1 if turn <= 21 else 0 for turn in range(1, 300)}
    rows = [
        (1, turn, "a", f"> Note {parents.get(turn)}.\nNote {turn}.")
        for turn in range(300)
    ]
    threaded_df = thread_messages(create_df(spark, SCHEMAS["conversations"], rows))
    assert to_sorted_rows(
        threaded_df["turn", "reply_to_turn", "thread_turn", "depth"]
    ) == [
        (turn, parents.get(turn), 0, turn if turn <= 21 else 1) for turn in range(300)
    ]


def test_long_conversations_are_split_into_examples(spark):
    schema = "conv_id long, position long, role string, text string"
    threaded_df = create_df(spark, schema, [(1, n, "user", str(n)) for n in (2, 0, 1)])
    examples_df = build_chat_examples(threaded_df, 2).select(
        "conv_id", "part", "messages.content"
    )
    assert to_sorted_rows(examples_df) == [(1, 0, ["0", "1"]), (1, 1, ["2"])]
