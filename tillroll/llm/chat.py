"""Write conversations as training text, with marks around what a model is to learn, and read such text back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.templates import compile_template

#: Turns between control strings; the model learns what assistants say.
TEMPLATE = """\
{% for turn in turns %}<|im_start|>{{ turn.role | line | escape }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>
{% endfor %}"""
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def escape(text: str) -> str:
    r"""Break up every ``<|``, with which control strings begin, by one more backslash: ``<|`` to ``<\|``, ``<\|`` to ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    r"""Write line breaks as ``\n`` and backslashes twice."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def _lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": one_line, "trim": str.strip}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text, and ``learned``: start and end, in characters, of each marked part.

    The template sees ``turns``, each with ``role`` and ``text``, in order of
    ``turn``; turns with the same number are ordered by role and text, those
    without one come first, and repeated rows stay.  Null roles and texts count
    as empty, and null is a conversation of its own.  Other columns are not read.

    A conversation is one row of the result, so all its turns meet in one task.
    """
    compile_template(template, ("turns",), FILTERS)  # fail here rather than in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, ("turns",), FILTERS)
        for batch in batches:
            found = [render(turns=t) for t in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in r.marked] for r in found]
            learned = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([r.text for r in found], pa.string()), learned], ["conv_id", "formatted", "learned"])

    said = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    schema = T.StructType([whole.schema["conv_id"], T.StructField("formatted", T.StringType()), T.StructField("learned", _SPANS)])
    return whole.mapInArrow(run, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What was said, read from text in the default template: ``turns`` (role, text) and the ``learned_text``; other columns stay."""
    result = T.StructType.fromDDL("turns array<struct<role: string, text: string>>, learned_text string")
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("learned").to_pylist()
            said = [[{"role": _lines(unescape(role)), "text": unescape(text)} for role, text in _TURN.findall(t)] for t in texts]
            learned = ["".join(unescape(t[s["start"] : s["end"]]) for s in own) for t, own in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(said, turns), pa.array(learned, pa.string())], [*batch.schema.names, *result.names])

    return formatted.mapInArrow(run, T.StructType([*formatted.schema, *result]))


def describe_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the text.

    Per conversation: ``n_turns``; ``turns_sha256``, the digest of role and
    text of every turn, each followed by a line break; ``loss_chars`` and
    ``loss_sha256``, length and digest of all text to learn; and
    ``formatted_chars``.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
