"""Exact and near-duplicate line removal using a partition-based edit distance join.

The algorithm is Pass-Join (Li, Deng, Wang and Feng, 2011). With k edits allowed, a line is split into k + 1 segments,
so any similar line contains one of them unchanged at a nearby position. Only built-in SQL functions are used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmart.functions.literals import literal, quoted
from funnelmart.llm.edit_distance import bounded_distance, letter_parities
from funnelmart.llm.frames import let, deduplicate_by_id, join_annotations
from funnelmart.operators.frames import (
    aggregate,
    derive,
    derive_once,
    project,
    union_all,
)
from funnelmart.operators.groups import with_group_aggregates
from funnelmart.session import save

_HAS_WORD = literal(r"[^\x20\x09-\x0D]")
_LINES = r"split(coalesce(text, ''), '\n')"
_LINE_ID_COLUMNS = "doc_id, line_no"
_UNCHANGED = "size(exact || near) = 0"
_HOT_BUCKET_THRESHOLD = 2000
_MAX_SPLIT_DEPTH = 4
_LINES_PER_SALT = 256
_PARITY_FILTER_THRESHOLD = 5


@dataclass(frozen=True)
class _EditThreshold:
    max_edits: int
    chars_per_edit: int

    def edits(self, chars: str) -> str:
        """Build SQL for the maximum edit distance between two lines, where ``chars`` is the shorter line's length."""
        return f"int(least(({chars}) DIV {self.chars_per_edit}, {self.max_edits}))"


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, chars_per_edit: int = 16
) -> DataFrame:
    """Remove :func:`duplicate_lines` and return ``doc_id``, ``text``, ``n_exact_lines`` and ``n_near_lines``.

    The counts are of removed lines. Null or empty text is unchanged, and a document with every line removed gets empty
    text. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the row with the maximum text. Other columns
    are ignored, and empty input returns no rows.
    """
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"), _EditThreshold(max_edits, chars_per_edit)
    )
    return project(
        cleaned,
        "doc_id",
        "text",
        n_exact_lines="bigint(size(exact))",
        n_near_lines="bigint(size(near))",
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 16,
    min_words_left: int = 1,
) -> DataFrame:
    """Remove duplicate lines as in :func:`dedup_lines`, but preserve the columns of ``docs``.

    Modified documents are dropped if fewer than ``min_words_left`` words remain. If there is an ``n_chars`` column,
    it is recomputed for modified documents.
    """
    columns = {name: f"others.{quoted(name)}" for name in docs.columns} | {
        "text": "text"
    }
    if "n_chars" in columns:
        length_expr = f"CAST(length(text) AS {dict(docs.dtypes)['n_chars']})"
        columns["n_chars"] = f"IF({_UNCHANGED}, others.n_chars, {length_expr})"
    has_min_words = rf"text RLIKE r'\A(?:\s*+\S++){{{min_words_left}}}'"
    cleaned = _remove_duplicate_lines(
        docs, _EditThreshold(max_edits, chars_per_edit)
    ).filter(f"{_UNCHANGED} OR {has_min_words}")
    return cleaned.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )


def duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 16,
    crowded: int = _HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``exact`` for each line that duplicates an earlier line.

    Lines are split on line feeds and ordered by document, then position. Blank lines are ignored. Two lines of any
    length match if they are within one edit per ``chars_per_edit`` characters of the shorter line, up to ``max_edits``.

    Only hashes are shuffled until a line is known to share a segment. Hot buckets with more than ``crowded`` distinct
    lines, such as templated text, are split again on the remainder of each line. This does not affect the result.
    """
    cleaned = _remove_duplicate_lines(
        docs.select("doc_id", "text"),
        _EditThreshold(max_edits, chars_per_edit),
        crowded,
    )
    unpivoted = project(
        cleaned, "doc_id", "stack(2, exact, true, near, false) AS (line_nos, exact)"
    )
    return project(unpivoted, "doc_id", "explode(line_nos) AS line_no", "exact")


def _remove_duplicate_lines(
    docs: DataFrame, threshold: _EditThreshold, crowded: int = _HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each document's cleaned ``text``, ``others`` struct, and ``exact`` and ``near`` duplicate line numbers.

    Any non-blank line that is not a first occurrence is an exact duplicate, so exact duplicates never need a join.
    """
    docs, other_columns = deduplicate_by_id(docs), ", ".join(
        quoted(name) for name in docs.columns if name != "text"
    )
    rows = project(
        docs,
        others=f"struct({other_columns})",
        doc_id="bigint(doc_id)",
        text="string(text)",
    )
    annotations = save(_first_occurrences(rows.drop("others"), threshold, crowded))
    cleaned_text = r"array_join(transform(array_except(numbers, exact || near), at -> lines[at]), '\n')"
    result_expr = let(
        f"named_struct('text', IF({_UNCHANGED}, text, {cleaned_text}), 'exact', exact, 'near', near)",
        lines=_LINES,
        numbers="sequence(0, size(lines) - 1)",
        exact=f"filter(array_except(numbers, coalesce(firsts, array())), at -> lines[at] RLIKE {_HAS_WORD})",
        near="coalesce(matched, array())",
    )
    return project(
        join_annotations(rows, annotations, "left"),
        "doc_id",
        "others",
        f"inline(array({result_expr}))",
    )


def _first_occurrences(
    texts: DataFrame, threshold: _EditThreshold, crowded: int
) -> DataFrame:
    """Collect each document's first-occurrence lines (``firsts``) and the near duplicates among them (``matched``)."""
    lines = project(texts, "doc_id", f"posexplode({_LINES}) AS (line_no, line)").filter(
        f"line RLIKE {_HAS_WORD}"
    )
    hashed = project(
        _with_keys(_init_buckets(lines), threshold),
        "doc_id",
        "line_no",
        "keys",
        high="xxhash64(line)",
        low="xxhash64(octet_length(line), line)",
    )
    unique_lines = aggregate(
        hashed,
        ["high", "low"],
        earliest=f"min(struct({_LINE_ID_COLUMNS}))",
        keys="first(keys)",
    )
    unique_lines = save(project(unique_lines, "earliest.*", "keys"))
    candidates = _fetch_lines(texts, _shared_keys(unique_lines, threshold))
    near_duplicates = _find_near_duplicate_lines(
        _bucket_lines(candidates, threshold, crowded), threshold
    )
    combined = union_all(
        unique_lines.drop("keys"), project(near_duplicates, "doc_id", near="line_no")
    )
    return aggregate(
        combined,
        ["doc_id"],
        firsts="collect_list(line_no)",
        matched="collect_set(near)",
    )


def _init_buckets(lines: DataFrame) -> DataFrame:
    """Assign all lines to one ``bucket`` and set ``rest``, the text left to split, to the whole line."""
    return project(
        lines, "*", bucket="0L", rest="line", chars="length(line)", n="chars"
    )


def _with_segment_bounds(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Add the edit limit and segment boundaries for each length difference, as used by :func:`_substrings`.

    Inlining these in every key would generate a method too large for the JVM to optimise. String slicing scans from
    the first character, so a ``rest`` of single-byte characters also gets a binary copy, ``plain``, sliced by offset.
    """
    length_diffs = range(threshold.max_edits + 1)
    lines = derive(
        lines,
        **{
            f"edits_{diff}": threshold.edits(f"chars - {diff}") for diff in length_diffs
        },
    )
    bounds = {
        f"edge_{diff}_{i}": (
            f"int({i}L * (n - {diff}) DIV greatest(edits_{diff} + 1, 1))" if i else "0"
        )
        for diff in length_diffs
        for i in range(threshold.max_edits + 2)
    }
    return derive(
        lines, **bounds, plain="IF(n = octet_length(rest), binary(rest), NULL)"
    )


def _substrings(threshold: _EditThreshold) -> Iterator[tuple[str, str]]:
    """Yield SQL for the join key of each selected substring of ``rest``, and for ``rest`` with that substring removed.

    The line's own segments come first, followed by the probes for each possible length difference. The probes cover
    every position where a segment of the shorter line could match, with the shift bounded by the edits available before
    and after that segment. A key is null if it needs more edits than the shorter line's length allows.
    """
    n_segments = threshold.max_edits + 1
    probes = [
        (diff, segment, shift)
        for diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if segment + abs(diff - shift) < n_segments
    ]
    for diff, segment, shift in dict.fromkeys(
        [*((0, segment, 0) for segment in range(n_segments)), *probes]
    ):
        start = f"edge_{diff}_{segment}"
        end = f"edge_{diff}_{segment + 1}"
        span = f"{start} + {shift + 1}, {end} - {start}"
        substring = f"IF(plain IS NULL, binary(substring(rest, {span})), substring(plain, {span}))"
        key = f"IF(edits_{diff} >= {segment + abs(diff - shift)}, xxhash64(bucket, {segment}, {substring}), NULL)"
        yield key, f"left(rest, {start} + {shift}) || substring(rest, {end} + {shift + 1})"


def _with_keys(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Add the join ``keys`` of ``rest``: one slot per possible segment, followed by the distinct probe keys.

    The column is null for lines too short to allow any edits.
    """
    keys = [key for key, _ in _substrings(threshold)]
    n_segments = threshold.max_edits + 1
    # Short lines have fewer segments, so use the segment index as a placeholder for each missing one.
    segment_keys = (
        f"coalesce({key}, {segment}L)" for segment, key in enumerate(keys[:n_segments])
    )
    keys_expr = f"IF(edits_0 > 0, array_distinct(array({', '.join([*segment_keys, *keys[n_segments:]])})), NULL)"
    return derive_once(
        _with_segment_bounds(lines, threshold), "keys", keys_expr
    ).select(*lines.columns, "keys")


def _index_entries(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    entries = project(lines, "*", "posexplode(keys) AS (rank, key)").filter(
        "key != rank"
    )
    return derive(entries, is_segment=f"rank <= {threshold.max_edits}")


def _shared_keys(lines: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Return the lines that share an index key, with ``sizes`` mapping each shared key to its bucket size."""
    entries = project(
        _index_entries(lines, threshold), "doc_id", "line_no", "key", "is_segment"
    )
    shared = with_group_aggregates(
        entries,
        ["key"],
        _LINE_ID_COLUMNS,
        "members > 1 AND indexed",
        members="count(*)",
        indexed="bool_or(is_segment)",
    )
    return aggregate(
        shared,
        ["doc_id", "line_no"],
        sizes="map_from_entries(collect_set(struct(key, members)))",
    )


def _fetch_lines(texts: DataFrame, shared: DataFrame) -> DataFrame:
    candidates = save(
        aggregate(shared, ["doc_id"], wanted="collect_list(struct(line_no, sizes))")
    )
    lines_expr = let(
        "transform(wanted, one -> struct(one.line_no, one.sizes, lines[one.line_no] AS line))",
        lines=_LINES,
    )
    return _init_buckets(
        save(
            project(
                join_annotations(texts, candidates), "doc_id", f"inline({lines_expr})"
            )
        )
    )


def _bucket_lines(
    lines: DataFrame, threshold: _EditThreshold, crowded: int
) -> DataFrame:
    """Bucket lines by shared key, recursively splitting hot buckets.

    Two similar lines remain similar once their common segment is removed, so the same partitioning can be reapplied.
    """
    final_buckets = []
    for levels_left in reversed(range(_MAX_SPLIT_DEPTH)):
        entries = derive(
            _index_entries(_with_keys(lines, threshold), threshold),
            members="try_element_at(sizes, key)",
        )
        leaf_entries = entries.filter(
            f"members <= {crowded}" if levels_left else "members > 0"
        )
        final_buckets.append(
            project(
                leaf_entries,
                "doc_id",
                "line_no",
                "line",
                "key",
                "is_segment",
                "members",
            )
        )
        lines = lines.filter(f"array_max(map_values(sizes)) > {crowded}")
        if not levels_left or lines.isEmpty():
            break
        split_exprs = ", ".join(
            f"struct({key} AS key, {rest} AS cut)"
            for key, rest in _substrings(threshold)
        )
        remainders = project(
            _with_segment_bounds(lines, threshold),
            "*",
            f"inline(array_distinct(array({split_exprs})))",
        )
        remainders = remainders.filter(f"try_element_at(sizes, key) > {crowded}")
        remainders = save(
            project(
                remainders,
                "doc_id",
                "line_no",
                "line",
                "chars",
                bucket="key",
                rest="cut",
                n="length(cut)",
            )
        )
        lines = save(
            remainders.join(
                _shared_keys(_with_keys(remainders, threshold), threshold),
                ["doc_id", "line_no"],
            )
        )
    return union_all(*final_buckets)


def _find_near_duplicate_lines(
    entries: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    """Find lines similar to an earlier line in a shared bucket. The semi join stops at one match and emits no pairs."""
    n_partitions = entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    entries = derive(
        entries,
        salts=f"int(least(ceil(members / {_LINES_PER_SALT}), {n_partitions}))",
        parities=f"IF(members >= {_PARITY_FILTER_THRESHOLD}, {letter_parities('line')}, 0L)",
        place=f"struct({_LINE_ID_COLUMNS})",
    )
    entries = save(
        entries.select("key", "salts", "place", "line", "is_segment", "parities")
    )
    salted = derive(entries, salt="pmod(hash(place), salts)")
    replicated = derive(entries, salt="explode(sequence(0, salts - 1))")
    replicated = replicated.toDF(*(f"other_{name}" for name in replicated.columns))
    max_distance = threshold.edits("least(length(line), length(other_line))")
    join_condition = f"""key = other_key AND salt = other_salt AND other_place < place AND (is_segment OR other_is_segment)
        AND bit_count(parities ^ other_parities) <= {2 * threshold.max_edits}
        AND {bounded_distance("line", "other_line", threshold.max_edits)} <= {max_distance}"""
    return salted.join(replicated, F.expr(join_condition), "left_semi").select(
        "place.*"
    )
