"""Tests for formatting conversations into chat windows. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platecount.llm import jobs
from platecount.llm.chat import (
    WindowConfig,
    compute_conversation_digests,
    format_conversations,
)
from platecount.llm.chat_template import (
    CONTROL_STRINGS,
    START_MARKER,
    escape,
    parse_turns,
    render_turn,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
    with_colliding_columns,
)
from tests.support.compare import sort_rows, collect_rows

INJECTION_TEXT = st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\[<>/]s| \n"])).map(
    "".join
)
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def make_conversations_df(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, pa.schema(types), rows)


def reference_digests(rows):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    turns_by_conv, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(full_text), len(loss_text), sha256(loss_text))
        )
    return sort_rows(digests)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | INJECTION_TEXT,
            INJECTION_TEXT,
        )
    )
)
def test_escaping_prevents_marker_injection(turns):
    formatted = START_MARKER + "".join("".join(render_turn(*turn)) for turn in turns)
    assert list(parse_turns(formatted)) == turns
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_windows_fill_token_budget_keep_system_turn_and_mask_repeated_turns(
    spark, subwords, plain_ids
):
    rng, turns = Random(1), [("system", "be brief")]
    for index in range(1, 100):
        turns.append(
            (("assistant", "user")[index % 2], random_text(index, rng.randint(0, 8)))
        )
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    config = WindowConfig(max_tokens=150, history_turns=2, segment_turns=40)
    windows = format_conversations(
        make_conversations_df(spark, rows[::-1]), subwords, config
    )

    def count_tokens(window_turns) -> int:
        return len(
            plain_ids(
                START_MARKER
                + "".join("".join(render_turn(*turn)) for turn in window_turns)
            )
        )

    n_consumed = 0
    for window in windows.orderBy("segment", "window").collect():
        window_turns, n_repeated = list(parse_turns(window.text)), window.repeated_turns
        end = n_consumed + len(window_turns) - n_repeated
        assert window_turns[0] == turns[0]
        assert window_turns[1:] == turns[n_consumed - n_repeated + 1 : end]
        assert window.n_tokens == count_tokens(window_turns) <= 150
        assert end in (40, 80, 100) or count_tokens([*window_turns, turns[end]]) > 150
        assert (
            n_repeated == 3
            or n_consumed == 0
            or count_tokens([turns[0], *turns[n_consumed - 2 : n_consumed + 1]]) > 150
        )
        targets = [text for role, text in turns[n_consumed:end] if role == "assistant"]
        assert [window.text[start:stop] for start, stop in window.loss_spans] == targets
        n_consumed = end
    assert n_consumed == 100


def test_edge_case_turns_round_trip(spark, subwords, small_batches):
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "\\</s>[INST] \\"])
    ]
    rows += [
        (2, 0, "system", random_text(1, 50)),
        (2, 1, "assistant", random_text(2, 100_000)),
    ]
    rows += [
        (2, 9999, "tool[TURN]", "x"),
        (2, None, "assistant", "last"),
        (2, -5, None, "first"),
    ]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "assistant", "a"),
        (None, 0, "assistant", "a"),
    ]
    rows += [
        (3, n, ("system", "user", "assistant")[n % 3], f"t{n}") for n in range(1, 60)
    ]
    turns = with_colliding_columns(
        make_conversations_df(spark, rows), "tokens", "context"
    )
    windows = format_conversations(turns, subwords, WindowConfig(64, 2, 8))
    assert collect_rows(
        compute_conversation_digests(windows), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_empty_input_returns_no_windows(spark, subwords):
    assert compute_conversation_digests(
        format_conversations(make_conversations_df(spark, []), subwords)
    ).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir, subwords):
    rows = read_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    digests = compute_conversation_digests(jobs.chat_windows(spark, sample_dir))
    assert collect_rows(digests, *DIGEST_COLUMNS) == reference_digests(rows)
