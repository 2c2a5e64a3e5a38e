"""Straightforward DuckDB SQL reference implementations of some of the text queries."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _windows(table: str, key: str, width: int) -> str:
    """Build SQL for the ``width``-word n-grams of each row's ``words``. Shorter rows yield all their words as one."""
    return f"""
    SELECT {key}, place, least(n, {width}) AS width, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM {table})
    QUALIFY place <= greatest(n - {width - 1}, 1)"""


BASE_QUALITY = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_SPACED_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_SPACED_WORD})] AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, place FROM ({_windows("split", "doc_id", 8)})
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_SPACED_WORD}) AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_windows("split", "doc_id", 4)})),
sizes AS (SELECT doc_id, count(phrase) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS number, item_id::varchar AS item,
        regexp_extract_all({_LOWERED}, {_PLAIN_WORD}) AS words
    FROM benchmark),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)),
patterns AS (SELECT item, width, phrase FROM ({_windows("items", "number", 10)}) JOIN items USING (number)),
phrases AS (
    SELECT doc_id, place, array_to_string(next_words[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM patterns)),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM phrases JOIN patterns USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS sha,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha, n // 8 * 10 + 1, 10))::bigint >> 35 - n % 8 * 5) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

MINHASH_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_SPACED_WORD}) AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_windows("split", "doc_id", 2)})),
sizes AS (SELECT doc_id, count(phrase) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b
        ON a.phrase = b.phrase AND a.doc_id != b.doc_id AND 100 * least(a.n, b.n) >= 80 * greatest(a.n, b.n)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece_no, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all({_LOWERED}, '[^.,;:!?\x0A-\x0D]+')) AS piece
        FROM documents)),
ahead AS (
    SELECT lang, list(word) OVER (
        PARTITION BY piece_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM (SELECT piece_no, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)),
frequent AS MATERIALIZED (
    SELECT lang, array_to_string(words[1:size], ' ') AS phrase, count(*) AS f
    FROM ahead, range(1, 5) sizes(size) WHERE size <= len(words) GROUP BY ALL HAVING count(*) >= 30),
spans AS MATERIALIZED (
    SELECT lang, phrase, f, head, tail, len(words) AS size, array_to_string(words[head:tail], ' ') AS part
    FROM (SELECT *, string_split(phrase, ' ') AS words FROM frequent), range(1, 5) h(head), range(1, 5) t(tail)
    WHERE head <= tail AND tail <= len(words) AND tail - head + 1 < len(words)),
parts AS MATERIALIZED (
    SELECT spans.*, inside.f AS part_f
    FROM spans JOIN frequent inside ON inside.lang = spans.lang AND inside.phrase = part),
cuts AS (
    SELECT lang, phrase, one.f AS a, one.part_f AS l, other.part_f AS r,
        (2000000::hugeint * one.f // (one.part_f + other.part_f))::bigint AS score
    FROM parts one JOIN parts other USING (lang, phrase)
    WHERE one.head = 1 AND other.head = one.tail + 1 AND other.tail = other.size
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, one.tail) = 1),
covered AS (SELECT lang, part AS phrase FROM parts WHERE 100 * f >= 80 * part_f),
totals AS (SELECT lang, sum(len(words))::bigint AS n FROM pieces GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts ANTI JOIN covered USING (lang, phrase) JOIN totals USING (lang) QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERED}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS MATERIALIZED (SELECT doc_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_no) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_n, coalesce(n, 0) AS n FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)),
shares AS MATERIALIZED (
    SELECT lang, source, term, n, 1 + 1000000000::hugeint * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000::hugeint * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
others AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang)),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM others LEFT JOIN sums USING (lang, source, item) WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::bigint AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 10
"""
