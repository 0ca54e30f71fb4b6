"""Boilerplate line removal with a log-template tree (based on He et al., "Drain", 2017), using only the DataFrame API.

Tokens that look like variable values are masked. The tree has a fixed depth: a line is routed to a leaf by its token
count and then by its leading tokens. Within a leaf, the tokens a line shares with the most other lines are its
constants and the rest become wildcards. Drain does this by comparing lines in arrival order; counting tokens instead
produces the same kind of template regardless of order and avoids processing a whole leaf in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import WORD, broadcast_if_small, deduplicate_by_id
from paysieve.operators.frames import with_column_no_pushdown
from paysieve.operators.joins import salted_join
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

WILDCARD = "<*>"

# Matches tokens containing a digit, an at sign or a URL scheme.
_VARIABLE_TOKEN_PATTERN = "[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    A line is routed by its first ``leading_tokens`` tokens, and at least ``constant_percent`` % of its tokens remain
    constants. A template is recurring if it appears in at least ``min_documents`` documents. Documents with identical
    text count once, so that exact duplicates aren't mistaken for boilerplate.
    """

    leading_tokens: int = 2
    constant_percent: int = 70
    min_documents: int = 10


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring line's ``doc_id``, zero-based ``line_no``, and ``template`` with its ``documents`` count.

    Text is split on line feeds, and blank lines never count as recurring. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest text. Other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    )
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_find_candidate_lines(texts, config, materialize))
        matched = salted_join(
            lines.drop("tokens"),
            materialize(_extract_templates(lines, config, materialize)),
            ["shape"],
            "inner",
        )
        matched = materialize(matched.select("doc_id", "line_no", "voter", "template"))
        template_counts = matched.groupBy("template").agg(
            F.count_distinct("voter").alias("documents")
        )
        recurring_templates = template_counts.filter(
            F.col("documents") >= config.min_documents
        )
        return checkpoint(
            salted_join(
                matched.drop("voter"), recurring_templates, ["template"], "inner"
            )
        )


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each document's ``text`` without recurring lines, its original ``n_lines`` and a ``dropped_lines`` count.

    Only lines reported by ``find_recurring_lines`` are removed. A null text stays null and has zero lines, a text that
    loses all of its lines becomes empty, and rows with a null id pass through unchanged.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    lines_to_drop = checkpoint(
        find_recurring_lines(texts, config)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("dropped"))
    )
    joined = with_column_no_pushdown(
        texts.join(broadcast_if_small(lines_to_drop), "doc_id", "left"),
        "lines",
        F.split("text", "\n"),
    )
    remaining_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(remaining_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0))
        .cast("bigint")
        .alias("dropped_lines"),
    )


def _find_candidate_lines(
    texts: DataFrame, config: TemplateTreeConfig, materialize: CheckpointFn
) -> DataFrame:
    """Return masked ``tokens`` for lines whose leaf meets ``min_documents``. Others are shuffled only as hashes."""
    lines = texts.select("doc_id", F.xxhash64("text").alias("voter"), "text").select(
        "doc_id", "voter", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    leaf_path = [
        F.size("tokens"),
        *(
            _mask_token(F.get("tokens", index))
            for index in range(config.leading_tokens)
        ),
    ]
    line_leaves = materialize(
        with_column_no_pushdown(lines, "tokens", _tokenize_line(F.col("line")))
        .filter(F.size("tokens") > 0)
        .select("doc_id", "voter", "line_no", F.xxhash64(*leaf_path).alias("leaf"))
    )
    leaf_counts = line_leaves.groupBy("leaf").agg(
        F.count_distinct("voter").alias("documents")
    )
    candidates = salted_join(
        line_leaves,
        leaf_counts.filter(F.col("documents") >= config.min_documents),
        ["leaf"],
        "inner",
    )
    candidates_by_doc = materialize(
        candidates.groupBy("doc_id", "voter").agg(
            F.collect_list("line_no").alias("line_nos")
        )
    )

    lines = with_column_no_pushdown(
        texts.join(broadcast_if_small(candidates_by_doc), "doc_id"),
        "lines",
        F.split("text", "\n"),
    )
    selected_lines = F.transform(
        "line_nos",
        lambda line_no: F.struct(
            line_no.alias("line_no"), F.col("lines")[line_no].alias("line")
        ),
    )
    lines = with_column_no_pushdown(
        lines.select("doc_id", "voter", F.inline(selected_lines)),
        "tokens",
        _tokenize_line(F.col("line")),
    )
    # A line with only variable tokens, such as a row of numbers, has no constant to match on, so leave it unmasked.
    is_all_variable = F.forall(
        "tokens", lambda token: token.rlike(_VARIABLE_TOKEN_PATTERN)
    )
    masked_tokens = F.when(is_all_variable, F.col("tokens")).otherwise(
        F.transform("tokens", _mask_token)
    )
    lines = lines.select(
        "doc_id",
        "voter",
        "line_no",
        F.xxhash64(*leaf_path).alias("leaf"),
        masked_tokens.alias("tokens"),
    )
    return lines.withColumn("shape", F.unhex(F.md5(F.array_join("tokens", " "))))


def _extract_templates(
    lines: DataFrame, config: TemplateTreeConfig, materialize: CheckpointFn
) -> DataFrame:
    """Return the ``template`` of each distinct masked line (``shape``) whose constants all meet the minimum support."""
    distinct_lines = materialize(
        lines.groupBy("shape", "leaf", "tokens").agg(
            F.count_distinct("voter").alias("documents")
        )
    )
    token_positions = distinct_lines.select(
        "shape", "leaf", "documents", F.posexplode("tokens").alias("position", "token")
    )
    token_support = token_positions.groupBy("leaf", "position", "token").agg(
        F.sum("documents").alias("support")
    )
    frequent_tokens = token_support.filter(F.col("support") >= config.min_documents)
    ranked_positions = (
        salted_join(
            token_positions, frequent_tokens, ["leaf", "position", "token"], "inner"
        )
        .groupBy("shape")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "position")), asc=False
            ).alias("ranked")
        )
    )

    constant_count = F.ceil(F.size("tokens") * config.constant_percent / 100).cast(
        "int"
    )
    support_cutoff = F.get("ranked", constant_count - 1)["support"]
    constant_positions = F.filter(
        "ranked", lambda entry: entry["support"] >= support_cutoff
    )["position"]
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), F.col("constants")
    )
    template_tokens = F.concat(
        F.transform(
            "constants",
            lambda pos: F.struct(
                pos.alias("position"), F.col("tokens")[pos].alias("token")
            ),
        ),
        F.transform(
            variable_positions,
            lambda pos: F.struct(pos.alias("position"), F.lit(WILDCARD).alias("token")),
        ),
    )
    return (
        distinct_lines.join(ranked_positions, "shape")
        .filter(F.size("ranked") >= constant_count)
        .withColumn("constants", constant_positions)
        .select(
            "shape",
            F.array_join(F.sort_array(template_tokens)["token"], " ").alias("template"),
        )
    )


def _tokenize_line(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(WORD), 0)


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)
