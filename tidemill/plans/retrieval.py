"""Passage retrieval and retrieval-augmented question answering jobs."""

from __future__ import annotations

from datetime import datetime, timezone
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    translate,
)

from tidemill.functions.text import has_word
from tidemill.operators import answering, cells, collection, word_vectors
from tidemill.operators.answering import PROMPT_TEMPLATE, best_sentence
from tidemill.operators.blocks import GROUP, GROUPS
from tidemill.operators.embedding import EmbedderLoader, embed, hashed_words
from tidemill.operators.models import ModelLoader
from tidemill.operators.search import Search
from tidemill.plans.indexing import page_index_build
from tidemill.sources import datasets
from tidemill.sources.model_results import ModelResults
from tidemill.sources.table import Table
from tidemill.sources.vector_index import VectorIndex
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.retrieval import retrieval_stream
from tidemill.workspace import spooled, resolve_work_folder

PASSAGE_SEARCH = Search("question_id", ["passage_id"])
# Distances between unit vectors often differ only by floating-point error; round so these count as ties.
CHUNK_SEARCH = Search("item_id", ["page_id", "chunk_no"], decimals=9)

FIRST_LOAD_UNTIL = datetime(2025, 3, 16, tzinfo=timezone.utc)

HIT_COLUMNS = ["question_id", "hit_rank", "passage_id", "distance"]
ANSWER_COLUMNS = ["context", "prompt", "answer", "error"]


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k nearest passages for each question.

    Ranks by squared Euclidean distance, breaking ties by lowest passage id. Questions and passages with
    null, wrong-sized or non-finite embeddings are excluded, as are passages without text.
    """
    return PASSAGE_SEARCH.nearest(
        _askers(spark, data_dir), _read_searchable_passages(spark, data_dir)
    ).select(*HIT_COLUMNS)


def filtered_vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k nearest passages in each question's language, or in any language if it is null.

    Candidates are pre-filtered, so closer passages in other languages never count toward a question's
    top k.
    """
    language_key = concat(
        lit("lang="), translate("lang", ascii_uppercase, ascii_lowercase)
    )
    queries = _askers(spark, data_dir).withColumn(
        GROUPS, array(coalesce(language_key, lit("any")))
    )
    candidates = _read_searchable_passages(spark, data_dir).withColumn(
        GROUP, explode(array(language_key, lit("any")))
    )
    return PASSAGE_SEARCH.nearest(queries, candidates).select(*HIT_COLUMNS)


def vector_top_k_approx(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reach: float = cells.DEFAULT_REACH,
) -> DataFrame:
    """Return the approximate top-k passages for each question, building the index if ``work_dir`` has none.

    Only the cells near each question are scanned. Reported distances are always exact; ``reach=1`` makes
    the search exact as well.
    """
    index = _open_index(spark, work_dir)
    if not index.exists():
        index.build(_read_searchable_passages(spark, data_dir))
    return index.search(_askers(spark, data_dir), reach).select(*HIT_COLUMNS)


def vector_index_update(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Add new passages to the stored index, remove superseded ones, and return the passage count per leaf.

    If ``work_dir`` has no index, one is first built from the passages indexed before ``first_load_until``.
    The update does not retrain the index.
    """
    index = _update_index(spark, data_dir, work_dir, first_load_until)
    return (
        index.live().groupBy(col(GROUP).alias("leaf")).agg(count("*").alias("passages"))
    )


def vector_index_update_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Return each question's approximate top-k passages 'before' and 'after' an incremental index update.

    Only the latest load of each page is indexed, so superseded passages are excluded from the 'after' hits.
    """
    index = _update_index(spark, data_dir, work_dir, first_load_until)
    queries = _askers(spark, data_dir)
    hits_before, hits_after = (
        index.search(queries, version=version).select(
            lit(stage).alias("stage"), *HIT_COLUMNS
        )
        for stage, version in (("before", 1), ("after", None))
    )
    return hits_before.union(hits_after)


def retrieval_recall(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reach: float = cells.DEFAULT_REACH,
) -> DataFrame:
    """Measure recall by counting each question's approximate hits within its maximum exact top-k distance.

    Run on representative questions to tune ``reach``: lower values scan less data but reduce recall.
    """
    max_exact_distances = (
        vector_top_k(spark, data_dir)
        .groupBy("question_id")
        .agg(F.max("distance").alias("_last_exact"))
    )
    approx_hits = vector_top_k_approx(spark, data_dir, work_dir, reach).join(
        max_exact_distances, "question_id"
    )
    good_hit_count = count_if(col("distance") <= col("_last_exact"))
    return approx_hits.groupBy("question_id").agg(
        count("*").alias("hits"), good_hit_count.alias("good_hits")
    )


def passage_neighbors_approx(
    spark: SparkSession, data_dir: str, reach: float = cells.DEFAULT_REACH
) -> DataFrame:
    """Return the approximate nearest neighbours of each passage.

    This is a self-join over the whole collection, so each passage is only compared with those in nearby
    cells.
    """
    return cells.neighbours(
        _read_searchable_passages(spark, data_dir), "passage_id", reach=reach
    )


def corpus_fitted_retrieval(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit word embeddings on the passage corpus and use them to retrieve passages for each question.

    Useful when no pretrained embedding model is available. The fitted model is saved to
    ``word_vectors``.
    """
    model_table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/word_vectors")
    passages = datasets.read_repartitioned(spark, data_dir, "passages")
    model_table.save(word_vectors.fit(passages))
    load_embedder = word_vectors.make_embedder_loader(model_table.read())
    queries = embed(
        _askers(spark, data_dir).filter(has_word(col("question"))),
        load_embedder,
        text="question",
    )
    candidates = embed(
        collection.filter_valid_embeddings(passages).filter(has_word(col("text"))),
        load_embedder,
    )
    return PASSAGE_SEARCH.nearest(queries, candidates).select(
        "question_id", "hit_rank", "passage_id"
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's retrieved texts, concatenated in rank order, with their passage ids."""
    contexts = _with_passage_context(_read_questions(spark, data_dir), data_dir)
    return contexts.selectExpr("question_id", "citations AS passage_ids", "context")


def render_prompts(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Render each question's prompt for inspection or for use with an external model."""
    contexts = _with_passage_context(_read_questions(spark, data_dir), data_dir)
    return answering.with_prompt(contexts, template).select("question_id", "prompt")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    template: str = PROMPT_TEMPLATE,
    load_model: ModelLoader = best_sentence,
) -> DataFrame:
    """Answer the questions that have no stored answer yet, and return all answers with their prompts.

    The context is built from the four nearest passages. If a question has no context or the model call
    fails, it gets an ``error`` instead of an answer and is retried on the next run.
    """
    return _answer_from_passages(
        spark, data_dir, work_dir, template, load_model
    ).select("question_id", *ANSWER_COLUMNS)


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    template: str = PROMPT_TEMPLATE,
    load_model: ModelLoader = best_sentence,
) -> DataFrame:
    """Run a chat model on each prompt and return the question, its answer or error, and the source passage ids."""
    answers = _answer_from_passages(spark, data_dir, work_dir, template, load_model)
    return answers.selectExpr(
        "question_id", "question", "answer", "error", "citations AS passage_ids"
    )


def page_question_answering(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_embedder: EmbedderLoader = hashed_words,
    template: str = PROMPT_TEMPLATE,
    load_model: ModelLoader = best_sentence,
) -> DataFrame:
    """Run the end-to-end RAG pipeline: index raw pages, retrieve context, and answer pending questions.

    Answers are persisted. Reruns only index new pages and reuse existing answers.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    chunks = page_index_build(spark, data_dir, work_dir, load_embedder)

    def answer_batch(pending: DataFrame) -> DataFrame:
        questions = pending.withColumnRenamed("text", "question").dropDuplicates(
            ["item_id"]
        )
        queries = embed(
            questions.filter("question IS NOT NULL"), load_embedder, text="question"
        )
        hits = CHUNK_SEARCH.nearest(queries, chunks, carry=["text"])
        prompts = answering.with_prompt(
            answering.with_context(questions, hits, "item_id", "page_id"), template
        )
        return answering.with_answer(prompts, "item_id", load_model)

    answer_store = ModelResults(spark, f"{work_dir}/page_answers", "item_id")
    return answer_store.fill_in(
        datasets.read(spark, data_dir, "benchmark"), answer_batch
    ).select("item_id", *ANSWER_COLUMNS)


def stream_question_retrieval(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrieve passages for a stream of questions with exactly-once semantics.

    Results are written to ``hits``, and questions with invalid embeddings to ``unusable_questions``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    schema = "question_id bigint, hit_rank int, passage_id bigint, distance double, source string, text string"
    hits_table = Table(spark, f"{work_dir}/hits").create_if_missing(schema)
    retrieval_stream(
        datasets.read_stream(spark, data_dir, "questions"),
        _read_searchable_passages(spark, data_dir),
        PASSAGE_SEARCH,
        carry=["source", "text"],
        hits=hits_table,
        unusable=Table(spark, f"{work_dir}/unusable_questions"),
        schedule=StreamConfig(f"{work_dir}/progress"),
    ).awaitTermination()
    return hits_table.read()


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "questions")


def _askers(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection.filter_valid_embeddings(
        _read_questions(spark, data_dir)
    ).dropDuplicates(["question_id"])


def _read_searchable_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection.filter_searchable(datasets.read(spark, data_dir, "passages"))


def _open_index(spark: SparkSession, work_dir: str | None) -> VectorIndex:
    return VectorIndex(
        spark, f"{resolve_work_folder(spark, work_dir)}/passage_index", PASSAGE_SEARCH
    )


def _update_index(
    spark: SparkSession, data_dir: str, work_dir: str | None, first_load_until: datetime
) -> VectorIndex:
    def get_latest_embeddings(passages: DataFrame) -> DataFrame:
        return spooled(
            collection.filter_searchable(collection.get_latest_loads(passages)).select(
                "passage_id", "embedding"
            )
        )

    index = _open_index(spark, work_dir)
    passages = datasets.read(spark, data_dir, "passages")
    if not index.exists():
        index.build(
            get_latest_embeddings(passages.filter(col("indexed_at") < first_load_until))
        )
    index.update(get_latest_embeddings(passages))
    return index


def _with_passage_context(questions: DataFrame, data_dir: str) -> DataFrame:
    questions, candidates = questions.dropDuplicates(
        ["question_id"]
    ), _read_searchable_passages(questions.sparkSession, data_dir)
    hits = PASSAGE_SEARCH.nearest(
        collection.filter_valid_embeddings(questions), candidates, carry=["text"]
    )
    return answering.with_context(
        questions.select("question_id", "question"), hits, "question_id", "passage_id"
    )


def _answer_from_passages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    template: str,
    load_model: ModelLoader,
) -> DataFrame:
    def answer_batch(questions: DataFrame) -> DataFrame:
        prompts = answering.with_prompt(
            _with_passage_context(questions, data_dir), template
        )
        return answering.with_answer(prompts, "question_id", load_model)

    answer_store = ModelResults(
        spark, f"{resolve_work_folder(spark, work_dir)}/answers", "question_id"
    )
    return answer_store.fill_in(_read_questions(spark, data_dir), answer_batch)
