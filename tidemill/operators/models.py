"""Per-row language model inference, where a failed call affects only its own row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A model is called as ``model(prompt, **fields)`` with the fields used to render the prompt, and
# returns text. Its loader runs once per task. A loader error fails the task, which Spark then retries.
Model = Callable[..., str]
ModelLoader = Callable[[], Model]

REPLY_CACHE_SIZE = 1024

_REPLY_TYPE = pa.struct({"text": pa.string(), "error": pa.string()})


def query_model(load_model: ModelLoader, request: Column) -> Column:
    """Call the model with a struct of ``prompt`` and fields, and return a struct of its ``text`` or ``error``.

    Null requests are skipped, and recent successful responses are cached per task.
    Every evaluation of the column calls the model again, so materialise the result.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = lru_cache(REPLY_CACHE_SIZE)(load_model())
        for requests in batches:
            yield pa.array(
                [
                    _call_model(model, fields) if fields else None
                    for fields in requests.to_pylist()
                ],
                _REPLY_TYPE,
            )

    return arrow_udf(predict_batches, "text string, error string").asNondeterministic()(
        request
    )


def _call_model(
    model: Model, fields: dict[str, str]
) -> tuple[bytes | None, bytes | None]:
    try:
        text = model(fields.pop("prompt"), **fields)
        if not isinstance(text, str):
            raise TypeError(f"the model returned {type(text).__name__}, not text")
        return text.encode(), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}".encode(errors="replace")
