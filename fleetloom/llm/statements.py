"""Reference DuckDB SQL for some of the corpus queries. Tests use it for expected results; it is not meant to scale."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n_shingles, min(node) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.vector, c.vector), lambda pair: pair[1] * pair[2]))::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

CHAT_TRAINING_TEXTS_SQL = """
WITH turns AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
           (sum(length(rendered)) OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text)))::BIGINT AS stop
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
    )
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY stop) AS said, string_agg(rendered, '' ORDER BY stop) AS whole,
           list({'start': stop - length(text || '<|im_end|>' || chr(10)), 'end': stop} ORDER BY stop)
               FILTER (role = 'assistant') AS spans
    FROM turns GROUP BY conv_id
)
SELECT conv_id, 0::BIGINT AS part, len(said) AS n_turns, count(*) OVER (PARTITION BY said) AS n_copies,
       whole AS text, coalesce(spans, []) AS trained_spans
FROM chats short
WHERE NOT EXISTS (FROM chats long WHERE len(long.said) > len(short.said) AND long.said[:len(short.said)] = short.said)
QUALIFY row_number() OVER (PARTITION BY said ORDER BY conv_id NULLS FIRST) = 1
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, page, count(DISTINCT page) OVER (PARTITION BY source) AS pages, unnest(parts) AS line,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, coalesce(md5(text), '') AS page, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS holders,
           bare != '' AND holders >= 3 AND 50 * holders > pages AS goes
    FROM lines
)
SELECT doc_id, documents.source, count(line) AS n_lines, count(*) FILTER (goes) AS n_lines_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, documents.source
"""
