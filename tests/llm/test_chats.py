"""Tests for chat layouts and templates. All records and turns are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfline.llm import jobs
from shelfline.llm.chat_layouts import (
    TurnArray,
    Turn,
    field_paths,
    aggregate_turns,
    read_turns,
    profile_schemas,
)
from shelfline.llm.chat_templates import (
    CHATML,
    INSTRUCT,
    ChatTemplate,
    format_chats,
    extract_masked_texts,
    parse_chat,
)
from tests.llm.corpus import (
    frame,
    prose,
    count_rows_by,
    with_conflicting_columns,
    write_folder,
)
from tests.support.plans import get_executed_plan
from tests.support.tables import collect_rows

RECORD_SCHEMA = pa.schema({"number": pa.int64(), "record": pa.string()})
CHAT_SCHEMA = pa.schema(
    {"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))}
)
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
LONG_TEXT = prose(0, 200_000)
EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]

# (record, expected layout, expected turns)
CASES = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"messages": [{"content": 7}, {"role": "x"}]}, "messages", [("", "7"), ("x", "")]),
    ({"system": "s", "messages": MESSAGES}, "messages", [("system", "s"), *EXCHANGE]),
    ({"prompt": "p", "completion": "c", "messages": MESSAGES}, "messages", EXCHANGE),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "q"}, {"url": "x"}, {"text": "!"}],
                }
            ]
        },
        "message_parts",
        [("user", "q!")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "q"},
                {"from": "gpt", "value": "a"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "systemInstruction": {"parts": [{"text": "s"}]},
            "contents": [{"role": "model", "parts": [{"text": "a"}]}],
        },
        "contents",
        [("system", "s"), ("assistant", "a")],
    ),
    (
        {"dialog": [{"user": "q", "bot": "a"}] * 2, "system": ""},
        "exchanges",
        EXCHANGE * 2,
    ),
    ({"instruction": "q", "output": "a"}, "instruction", EXCHANGE),
    (
        {"instruction": "q", "input": "", "output": "a", "meta": {"x": 1.5}},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "q", "context": "c", "response": LONG_TEXT},
        "context",
        [("user", "q\n\nc"), ("assistant", LONG_TEXT)],
    ),
    (
        {"prompt": "", "completion": None},
        "completion",
        [("user", ""), ("assistant", "")],
    ),
    (
        {"question": "q", "answer": "a", "a.b: >`": [[1]], "": 0, "9": 0},
        "question",
        EXCHANGE,
    ),
    ({"data": {"question": "q", "answer": "a"}}, None, None),
    (
        {"messages": [MESSAGES[0], {"role": "user", "content": [{"text": "q"}]}]},
        None,
        None,
    ),
    ({"messages": []}, None, None),
    ([1], None, None),
]
MALFORMED_RECORDS = [None, "", '{"prompt": "cut', '{"a": 1, "a": 2}']


def make_records_df(spark, texts: list):
    return frame(
        spark,
        [dict(zip(RECORD_SCHEMA.names, row)) for row in enumerate(texts)],
        RECORD_SCHEMA,
    )


def to_role_text_pairs(turns: list[dict] | None) -> list[tuple] | None:
    return turns and [(turn["role"] or "", turn["text"] or "") for turn in turns]


def test_read_turns_normalizes_each_layout(spark):
    records_df = make_records_df(
        spark, [json.dumps(case[0]) for case in CASES] + MALFORMED_RECORDS
    )
    turns_df = read_turns(
        with_conflicting_columns(
            records_df.union(records_df), "layout", "paths", "turns"
        )
    )
    assert not any(
        name in get_executed_plan(format_chats(turns_df)).toString()
        for name in ("Python", "InArrow")
    )
    rows = sorted(collect_rows(turns_df), key=lambda row: row["number"])
    assert rows[::2] == rows[1::2] and {row["paths"] for row in rows} == {"extra"}
    actual = [(row["layout"], to_role_text_pairs(row["turns"])) for row in rows[::2]]
    assert actual == [case[1:] for case in CASES] + [(None, None)] * len(
        MALFORMED_RECORDS
    )
    fingerprints = [row["fingerprint"] for row in rows[::2]]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(CASES)
    assert fingerprints[len(CASES) :] == [None] * len(MALFORMED_RECORDS)


def test_field_paths_match_recursive_traversal(spark):
    rng = random.Random(0)

    def make_random_value(depth: int):
        shape = rng.randrange(3) if depth else 0
        if shape == 1:
            return [make_random_value(depth - 1)] * rng.randint(1, 2)
        if shape == 2:
            return {
                name: make_random_value(depth - 1)
                for name in rng.sample(["a", "B_1", "x, y", "é>"], 2)
            }
        return rng.choice([None, True, 1, 2.5, 1e300, 'OBJECT<"a": ['])

    def get_leaf_paths(value, path: str) -> set[str]:
        if isinstance(value, list):
            return get_leaf_paths(value[0], f"{path}[]")
        if isinstance(value, dict):
            quoted_names = {
                name: name if name.isidentifier() else f"`{name}`" for name in value
            }
            return set().union(
                *(
                    get_leaf_paths(value[name], f"{path}.{quoted_names[name]}")
                    for name in value
                )
            )
        return {path[1:]}

    records_df = make_records_df(
        spark, [json.dumps({"top": make_random_value(5)}) for _ in range(200)]
    )
    for row in collect_rows(records_df.withColumn("paths", field_paths())):
        assert row["paths"] == sorted(get_leaf_paths(json.loads(row["record"]), ""))


def test_read_turns_uses_precomputed_schema_profile_and_custom_layouts(spark):
    layouts = {
        "own": [
            TurnArray("log.`the days`", [TurnArray("lines", [Turn("user", "said")])])
        ]
    }
    record = {
        "log": {
            "the days": [{"lines": [{"said": "a"}]}, {}, {"lines": [{"said": "b"}]}]
        }
    }
    records_df = make_records_df(
        spark, [json.dumps(record), json.dumps(record | {"new": 1})]
    )
    schemas_df = profile_schemas(records_df.filter("number = 0"), layouts)
    rows = collect_rows(read_turns(records_df, layouts, schemas_df).orderBy("number"))
    assert [to_role_text_pairs(row["turns"]) for row in rows] == [
        [("user", "a"), ("user", "b")],
        None,
    ]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_formatting_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, *"\\\\<[\n 😀\ufeff$\0", "\\\\"]
    fragments += [
        part for control in template.controls for part in (control[1:], control[:-1])
    ]
    roles = ["system", "user", "assistant", "assistant", "to:ol\n</s> é", "", None]

    def make_random_turn() -> dict:
        text = "".join(rng.choices(fragments, k=rng.randrange(8))) or rng.choice(
            ["", None]
        )
        return {"role": rng.choice(roles), "text": text}

    chats = [
        [make_random_turn() for _ in range(size)]
        for size in [*range(5)] * 60 + [20_000]
    ]
    chats += [None, [{"role": "assistant", "text": LONG_TEXT}]]
    chats_df = with_conflicting_columns(
        frame(spark, [{"turns": turns} for turns in chats], CHAT_SCHEMA), "formatted"
    )
    text = F.col("formatted")
    mask = F.col("loss_mask")
    round_trip_columns = {
        "parsed": parse_chat(text, template),
        "masked": extract_masked_texts(text, mask, template),
    }
    for row in collect_rows(
        format_chats(chats_df, template).withColumns(round_trip_columns)
    ):
        turns = to_role_text_pairs(row["turns"])
        assert to_role_text_pairs(row["parsed"]) == turns
        if turns is None:
            assert row["formatted"] is row["loss_mask"] is None
            continue
        answers = [text for role, text in turns if role == "assistant"]
        assert row["masked"] == answers
        spans = (
            row["formatted"][span["start"] : span["end"]] for span in row["loss_mask"]
        )
        assert [span.replace("\\", "") for span in spans] == [
            a.replace("\\", "") for a in answers
        ]
        num_control_tokens = sum(map(row["formatted"].count, template.controls))
        assert num_control_tokens == 2 * len(turns) + bool(template.begin)


def test_format_chats_returns_expected_text_and_loss_mask(spark):
    turns = [("user", r"C:\x [/INST]"), ("tool", "1"), ("assistant", r"é<\/s>")]
    chats_df = frame(
        spark, [{"turns": [{"role": r, "text": t} for r, t in turns]}], CHAT_SCHEMA
    )
    (row,) = collect_rows(format_chats(chats_df, train_on_closer=True))
    expected = r"<s>[INST]C:\x [\/INST][/INST][ROLE]tool:1[/ROLE][ANSWER]é<\\/s></s>"
    assert row["formatted"] == expected
    assert row["loss_mask"] == [{"start": expected.index("é"), "end": len(expected)}]


@pytest.mark.parametrize(
    "marks", [("<a>", ":", "<a>b"), ("<<a", ":", "[b]"), ("<a>", "", "<b>")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)


def test_aggregate_turns_orders_turns_deterministically(spark, tmp_path):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, None, None),
        (0, "x", "a"),
        (0, "x", "a"),
    ]
    rows = [
        dict(zip(TURN_SCHEMA.names, (conv_id, *turn)))
        for conv_id in (1, None)
        for turn in turns
    ]
    actual = collect_rows(
        aggregate_turns(
            with_conflicting_columns(frame(spark, rows, TURN_SCHEMA), "turns", "said")
        )
    )
    expected = [("x", "a"), ("x", "a"), ("", ""), ("user", "b"), ("user", "last")]
    assert [to_role_text_pairs(row["turns"]) for row in actual] == [expected] * 2
    folder = write_folder(tmp_path, conversations=TURN_SCHEMA.empty_table())
    assert not jobs.format_conversations(spark, folder).count()


def test_jobs_read_jsonl_files(spark, tmp_path):
    assert not format_chats(read_turns(make_records_df(spark, []))).count()
    (tmp_path / "set").mkdir()
    (tmp_path / "set" / "a.jsonl").write_text(
        '{"prompt": "q", "completion": "a"}\n\n{}\n' * 2
    )
    schemas = collect_rows(jobs.chat_schemas(spark, str(tmp_path)))
    assert count_rows_by(schemas, "layout", "records") == {
        ("completion", 2): 1,
        (None, 2): 1,
    }
    text_counts = count_rows_by(
        collect_rows(jobs.format_chat_records(spark, str(tmp_path))), "formatted"
    )
    assert text_counts == {("<s>[INST]q[/INST][ANSWER]a</s>",): 2, (None,): 2}
