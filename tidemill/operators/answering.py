"""Retrieval-augmented generation: build a context, prompt and answer from each question's search hits."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
    when,
)

from tidemill.functions.text import fill_template, is_blank
from tidemill.operators.models import Model, ModelLoader, query_model
from tidemill.workspace import get_task_count

PROMPT_TEMPLATE = "Question: {question}\nContext: {context}\nAnswer:"
NO_CONTEXT_ERROR = "No context was found for the question"


def best_sentence() -> Model:
    """Return an offline model that extracts the context sentence with the most word overlap with the question."""

    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"\w+", text.lower()))

    def model(_prompt: str, question: str | None, context: str) -> str:
        question_tokens = tokenize(question or "")
        sentences = (
            sentence.strip() for sentence in re.split(r"(?<=[.!?])\s|\n", context)
        )
        return max(
            filter(None, sentences),
            key=lambda sentence: len(question_tokens & tokenize(sentence)),
            default=context,
        )

    return model


def with_context(
    questions: DataFrame, hits: DataFrame, key: str, citation_col: str
) -> DataFrame:
    """Add ``context`` (the hit texts joined in rank order) and ``citations`` (their ``citation_col`` values).

    Both are empty for a question without hits.
    """
    ranked_hits = hits.groupBy(key).agg(
        sort_array(collect_list(struct("hit_rank", citation_col, "text"))).alias(
            "_hits"
        )
    )
    return questions.join(ranked_hits, key, "left").select(
        *questions.columns,
        coalesce(f"_hits.{citation_col}", array()).alias("citations"),
        concat_ws("\n", "_hits.text").alias("context"),
    )


def with_prompt(questions: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add a ``prompt`` column by filling the template with ``question`` and ``context``."""
    return questions.withColumn(
        "prompt",
        fill_template(template, question=col("question"), context=col("context")),
    )


def with_answer(
    prompts: DataFrame, key: str, load_model: ModelLoader = best_sentence
) -> DataFrame:
    """Add the model's ``answer``, or an ``error``. Questions with a blank context are not sent to the model."""
    is_context_blank = is_blank(col("context"))
    response = query_model(
        load_model, when(~is_context_blank, struct("prompt", "question", "context"))
    )
    # Prompts are small but inference is slow, so set the partition count explicitly instead of relying on data size.
    responses = prompts.repartition(
        get_task_count(prompts.sparkSession), key
    ).withColumn("_reply", response)
    error = when(is_context_blank, NO_CONTEXT_ERROR).otherwise(col("_reply.error"))
    return responses.withColumns({"answer": col("_reply.text"), "error": error}).drop(
        "_reply"
    )
