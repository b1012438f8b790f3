"""Tests for reply linking and chat formatting. All messages are synthetic."""

import random
import textwrap

from tests.builders import make_df
from tests.llm.corpus import make_paragraph, with_conflicting_columns
from trialmart.llm.quotations import format_chats, link_replies

QUESTION = "Does the kettle work on Tuesdays? Mine only hums.\nAny advice is welcome."


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "channel STRING, sent INT, role STRING, text STRING", rows)
    )


def quote(text: str, prefix: str = "> ") -> str:
    return textwrap.indent(text, prefix, lambda _: True)


def make_reply(body: str, *quoted: str) -> str:
    """Build a reply with nested quotations, given in `quoted` from outermost to innermost."""
    return f"{quote(make_reply(*quoted))}\n{body}" if quoted else body


def test_reconstructs_thread_from_quotations(spark):
    texts = [
        QUESTION,
        "An unrelated note: 3 > 2.",
        f"On Monday, Ash wrote:\r\n{quote(textwrap.fill(QUESTION.upper(), 20))}\r\n\r\nDescale it first.",
        f"Done, thanks!\n\nKit wrote:\n\n> Ash wrote:\n{quote(QUESTION, '>>')}\n>\n> Descale it first.",
        " > Mine only hums.\nMine too.\n > Any advice is welcome.\nBuy a pot.",
        f"{quote(QUESTION, '> > ')}\n> This answer never reached the list.\nI disagree.",
        "> Words from a book that nobody here has written down at all. Mine too.\nA nice line.",
    ]
    linked_df = link_replies(
        make_messages_df(
            spark,
            [("list", sent, f"user{sent}", text) for sent, text in enumerate(texts)],
        )
    )
    result_df = linked_df.orderBy("sent").select(
        "text", "quote_levels", "reply_to", "conversation", "chain", "position"
    )
    assert result_df.collect() == [
        (QUESTION, 0, None, 1, 1, 0),
        ("An unrelated note: 3 > 2.", 0, None, 2, 2, 0),
        ("Descale it first.", 1, 1, 1, 1, 1),
        ("Done, thanks!", 2, 3, 1, 1, 2),
        ("Mine too.\n\nBuy a pot.", 1, 1, 1, 5, 0),
        ("I disagree.", 2, 1, 1, 6, 0),
        ("A nice line.", 1, None, 7, 7, 0),
    ]
    chats = (
        format_chats(linked_df, max_turns=2)
        .filter("conversation = 1")
        .orderBy("chain", "part")
        .collect()
    )
    assert [(chat.reply_to, chat.turns) for chat in chats] == [
        (None, 2),
        (3, 1),
        (1, 1),
        (1, 1),
    ]
    assert (
        chats[0].chat
        == f"<|user0|>\n{QUESTION}<|end|>\n<|user2|>\nDescale it first.<|end|>\n"
    )


def test_code_blocks_and_non_alphabetic_turns_round_trip(spark):
    chats = {
        "code": [
            "Add?",
            "Run:\n```python\nhe said:\n>>> 1 + 1\n\n2\n```\nSee?",
            "~~~\n> ls\n~~~",
            "Yes.",
            "Good.",
        ],
        "signs": ["First words.", "👍", "?!", "Last words."],
    }
    rows = [
        (name, n, "a", make_reply(*turns[n::-1][:3]))
        for name, turns in chats.items()
        for n in range(len(turns))
    ]
    rows += [
        ("empty", n, "a", text)
        for n, text in enumerate(
            ["One.", make_reply("", "One."), make_reply("Two.", "", "One.")]
        )
    ]
    expected = [("empty", ["One.", "Two."]), ("empty", [""]), *chats.items()]
    result_df = format_chats(
        link_replies(make_messages_df(spark, rows)), template="%2$s|"
    ).select("channel", "chat")
    assert sorted(result_df.collect()) == sorted(
        (name, "|".join([*turns, ""])) for name, turns in expected
    )


def test_reply_links_match_brute_force(spark, like_a_cluster):
    rng = random.Random(3)
    phrases = [make_paragraph(rng, 1) for _ in range(25)]
    posts = [
        (rng.choice("ab"), rng.choice(phrases), rng.choice([None, *phrases]))
        for _ in range(200)
    ]
    expected = [
        max(
            (
                n
                for n, earlier in enumerate(posts[:sent])
                if earlier[:2] == (channel, quoted)
            ),
            default=None,
        )
        for sent, (channel, _, quoted) in enumerate(posts)
    ]
    rows = [
        (channel, n, "a", make_reply(body, quoted) if quoted else body)
        for n, (channel, body, quoted) in enumerate(posts)
    ]
    linked_rows = link_replies(make_messages_df(spark, rows)).orderBy("sent").collect()
    sent_by_message_no = {row.message_no: row.sent for row in linked_rows}
    assert [sent_by_message_no.get(row.reply_to) for row in linked_rows] == expected


def test_nested_quotes_link_replies_without_quotes_and_boilerplate_causes_no_false_links(
    spark,
):
    signature = "Sent from a rather long and very common signature line."
    rows = [
        ("a", 1, "user", f"First.\n{signature}"),
        ("a", 2, "user", f"Second.\n{signature}"),
        ("a", 3, "user", f">> First.\n> Second.\n> {signature}\nThird."),
        ("b", 4, "user", "> First.\n> From the future.\nElsewhere."),
        ("b", 5, "user", "From the future."),
    ]
    linked_df = link_replies(make_messages_df(spark, rows)).orderBy("sent")
    assert linked_df.select("reply_to", "depth").collect() == [
        (None, 0),
        (1, 1),
        (2, 2),
        (None, 0),
        (None, 0),
    ]


def test_reconstructs_deep_chain_and_high_fan_out_post(spark, like_a_cluster):
    rng = random.Random(0)
    parents = [None, *range(40), *[0] * 200, *(rng.randrange(200) for _ in range(100))]
    bodies = [make_paragraph(rng, 2) for _ in parents]
    depths = []
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    texts = [
        body if parent is None else f"{quote(bodies[parent])}\n{body}"
        for body, parent in zip(bodies, parents)
    ]
    linked_df = link_replies(
        make_messages_df(
            spark, [("list", sent, "user", text) for sent, text in enumerate(texts)]
        )
    )
    rows = linked_df.orderBy("sent").collect()
    assert [(row.depth, row.text, row.conversation) for row in rows] == [
        (*pair, 1) for pair in zip(depths, bodies)
    ]
    assert all(row.reply_to == parents[row.sent] + 1 for row in rows[1:])
    message_no_by_position = {(row.chain, row.position): row.message_no for row in rows}
    assert len(message_no_by_position) == len(rows) and len(
        {row.chain for row in rows}
    ) == len(rows) - len(set(parents[1:]))
    for row in rows:
        assert (
            message_no_by_position[row.chain, row.position - 1] == row.reply_to
            if row.position
            else row.chain == row.message_no
        )


def test_chats_with_repeated_turns_round_trip(spark, like_a_cluster):
    # Synthetic chat turns.
    chats = {
        "story": [
            "Write a story.",
            "Part one.",
            "Continue.",
            "Part two.",
            "Continue.",
            "Part three.",
        ],
        "echo": ["Again."] * 30,
    }
    rows = [
        (channel, sent, "user", make_reply(*turns[sent::-1][:3]))
        for channel, turns in chats.items()
        for sent in range(len(turns))
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    expected = {
        channel: "".join(f"<|user|>\n{turn}<|end|>\n" for turn in turns)
        for channel, turns in chats.items()
    }
    assert dict(format_chats(linked_df).select("channel", "chat").collect()) == expected
    assert all(row.depth == row.sent for row in linked_df.collect())


def test_resolves_correct_parent_when_quote_matches_multiple_messages(
    spark, like_a_cluster
):
    # Synthetic threads, each a list of (message text, parent index) pairs.
    root_messages = [("One.", None), ("Two.", None)]
    signature = "Sent from a rather long and very common signature line."
    threads = {
        "nested": [
            *root_messages,
            (make_reply("Go.", "One."), 0),
            (make_reply("Go.", "Two."), 1),
            (make_reply("Go.", "One."), 0),
        ]
        + [(make_reply("Done.", "Go.", "Two."), 3), (make_reply("Fine.", "Go."), 4)],
        "trimmed": [
            *root_messages,
            (make_reply("Go.", "One."), 0),
            (make_reply("Go. Be brief.", "Two."), 1),
        ]
        + [(make_reply("Done.", "Go.", "Two."), 3)],
        "silent": [
            ("Go.", None),
            *root_messages,
            ("Go.", 1),
            (make_reply("Go.", "Two."), 2),
            (make_reply("Done.", "Go.", "One."), 3),
        ],
        "inner": [
            ("Go.", None),
            ("Go.", None),
            ("Why?", 1),
            ("Go.", None),
            (make_reply("Because.", "Why?", "Go."), 2),
        ],
        "signed": [
            ("Thanks.", None),
            (signature, None),
            (f"Solved.\nThanks.\n{signature}", None),
        ]
        + [
            (f"Hello.\n{signature}", None),
            (make_reply("Welcome.", f"Thanks.\n{signature}"), 2),
        ],
        "scattered": [
            *root_messages,
            ("One. Two.", None),
            *root_messages,
            (make_reply("Three.", "One.\nTwo."), 2),
        ],
    }
    rows = [
        (name, sent, "user", text)
        for name, thread in threads.items()
        for sent, (text, _) in enumerate(thread)
    ]
    linked_rows = (
        link_replies(make_messages_df(spark, rows)).orderBy("message_no").collect()
    )
    sent_by_message_no = {row.message_no: row.sent for row in linked_rows}
    actual = {
        name: [
            sent_by_message_no.get(row.reply_to)
            for row in linked_rows
            if row.channel == name
        ]
        for name in threads
    }
    assert actual == {
        name: [parent for _, parent in thread] for name, thread in threads.items()
    }


def test_handles_nulls_duplicates_and_very_long_messages(spark):
    long_text = "\n".join(f"Line {number}." for number in range(20_000))
    interleaved = "\n".join(f"> {line}\nNo." for line in long_text.splitlines())
    rows = [
        (None, None, None, long_text),
        (None, 1, "a", None),
        (None, 1, "b", ">" * 9000),
    ]
    linked_df = link_replies(
        make_messages_df(spark, rows + [(None, 2, "a", interleaved)] * 2)
    ).orderBy("message_no")
    reply_body = "\n\n".join(["No."] * 20_000)
    expected = [
        (long_text, None),
        ("", None),
        ("", None),
        (reply_body, 1),
        (reply_body, 1),
    ]
    assert linked_df.select("text", "reply_to").collect() == expected
    assert (
        format_chats(linked_df)
        .filter("chain = 1")
        .first()
        .chat.startswith("<|unknown|>\nLine 0.")
    )


def test_empty_input(spark):
    assert format_chats(link_replies(make_messages_df(spark, []))).collect() == []
