"""Run a function over document texts inside Spark tasks, keeping each row beside its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextFunction = Callable[[pa.Array], dict[str, object]]


def judge_texts(docs: DataFrame, make: Callable[[], TextFunction], result: str, keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` beside the struct ``result`` of its text.

    ``make`` builds, once per task, a function from an Arrow text column to
    one array per field of ``result`` (a DDL list of fields).  ``keep`` names
    the columns carried in ``row``, all by default.  Both structs keep their
    own names, so a document column may be called like a result field.
    Nothing is shuffled.
    """
    keep = docs.columns if keep is None else keep
    sent = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), *([] if "text" in keep else [docs["text"]]))
    fields = T.StructType.fromDDL(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            row = batch.column(0)
            texts = batch.column(1) if batch.num_columns > 1 else row.field("text")
            found = function(texts)
            values = [found[f.name] if isinstance(found[f.name], pa.Array) else pa.array(found[f.name]) for f in fields]
            yield pa.RecordBatch.from_arrays([row, pa.StructArray.from_arrays(values, [f.name for f in fields])], ["row", "result"])

    schema = T.StructType([T.StructField("row", sent.schema["row"].dataType), T.StructField("result", fields)])
    return sent.mapInArrow(run, schema)
