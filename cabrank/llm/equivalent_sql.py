"""Reference DuckDB SQL for the two near-duplicate queries, using brute-force pairwise comparison."""

_COMPONENTS_SQL = """
reachable(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
), components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""

DOCUMENT_COMPONENTS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), nodes AS (
    SELECT id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
        list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2])) END AS shingles
    FROM split
), uses AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM uses a JOIN uses b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), {_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

VECTOR_COMPONENTS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), {_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components"""
