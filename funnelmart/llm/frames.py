"""DataFrame transformations and SQL expression builders shared by the text operators."""

from pyspark.sql import DataFrame

from funnelmart.functions.literals import quoted
from funnelmart.operators.frames import aggregate, project


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest by id, keeping the row with the greatest content.

    Uniqueness is checked first, so a table without duplicate ids is not shuffled.
    """
    non_null_df = df.filter(f"{id_col} IS NOT NULL")
    if aggregate(non_null_df, [id_col], n="count(*)").filter("n > 1").isEmpty():
        return non_null_df
    row_expr = f"struct({', '.join(map(quoted, df.columns))})"
    return aggregate(
        non_null_df,
        [id_col],
        row=f"max_by({row_expr}, struct({content_col}, md5(to_json({row_expr}))))",
    ).select("row.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with one row per document; see :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        project(docs, doc_id="bigint(doc_id)", text="string(text)")
    )


def join_annotations(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their ``annotations`` on ``doc_id``.

    Annotations grow with the corpus, so they are never broadcast. They are much smaller than the texts, though, so
    they form the build side of a shuffle hash join, which avoids sorting the texts.
    """
    return texts.join(annotations.hint("shuffle_hash"), "doc_id", how)


def count_cutoff(df: DataFrame, count_expr: str, max_rows: int) -> int:
    """Return the lowest count threshold that keeps at most ``max_rows`` rows. Only a count histogram is collected."""
    cumulative_rows = 0
    for value, num_rows in sorted(
        aggregate(df, [f"{count_expr} AS value"], size="count(*)").collect(),
        reverse=True,
    ):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return value + 1
    return 0


def scaled_ratio(count: str, scale: int, total: str) -> str:
    """Build SQL for an exact ``floor(scale * count / total)``, using slower decimals only to avoid 64-bit overflow."""
    long_product = f"({count}) * {scale}L"
    decimal_product = f"CAST({count} AS decimal(20, 0)) * {scale}"
    return f"IF({count} <= {(2**63 - 1) // scale}, {long_product} DIV ({total}), {decimal_product} DIV ({total}))"


def let(body: str, /, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order, and then evaluates ``body``.

    Spark does not eliminate common subexpressions inside lambdas, and it inlines a column's expression into every
    filter on that column. Binding a value to a lambda argument avoids recomputation in both cases.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
