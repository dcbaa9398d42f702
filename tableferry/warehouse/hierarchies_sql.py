"""DuckDB reference queries for the expected results of the hierarchy jobs, using recursive CTEs."""

_IS_CURRENT = "version_no = (SELECT max(version_no) FROM segments)"

_NODES = """
    listed AS (
        SELECT row_id, version_no, trim(child, ' ') AS node, nullif(trim(parent, ' '), '') AS parent
        FROM taken
    ), nodes AS (
        SELECT version_no, node, first(parent ORDER BY row_id DESC) AS parent,
               count(*) AS listings, count(DISTINCT parent) AS parent_count
        FROM listed GROUP BY ALL
    )
"""


def _walk(predicate: str, root: str) -> str:
    """Build CTEs ending in ``numbered``: nested sets under ``root`` for rows matching ``predicate``."""
    return f"""
    WITH RECURSIVE taken AS (SELECT * FROM segments WHERE {predicate}), {_NODES},
    walk AS (
        SELECT version_no, '{root}' AS node, ['{root}'] AS path
        FROM (SELECT version_no FROM taken UNION SELECT coalesce(max(version_no), 0) FROM taken)
        UNION ALL
        SELECT n.version_no, n.node, list_append(w.path, n.node)
        FROM walk w JOIN nodes n ON n.version_no = w.version_no AND n.parent = w.node
        WHERE n.node <> '{root}'
    ), lineage AS (
        SELECT version_no, unnest(path) AS node, walk.node AS descendant FROM walk
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY version_no ORDER BY path) AS visit_no,
               2 * visit_no - len(path) AS left_no, left_no + 2 * size - 1 AS right_no
        FROM walk
        JOIN (SELECT version_no, node, count(*) AS size FROM lineage GROUP BY ALL)
            USING (version_no, node)
    )"""


CURRENT_NESTED_SETS = f"""
    {_walk(_IS_CURRENT, "TOTAL")}
    SELECT row_id, child, parent, coalesce(left_no, 1) AS left_no, coalesce(right_no, 1) AS right_no
    FROM taken LEFT JOIN numbered ON node = trim(child, ' ')
"""

DIVISION_DEPTH_FIRST = f"""
    {_walk(_IS_CURRENT, "DIV_A")}
    SELECT node, visit_no, len(path)::INT AS level_no, path[-2] AS parent_node, size = 1 AS is_leaf
    FROM numbered
"""

_HAS_NO_DELIMITERS = r"NOT regexp_matches(concat(child, parent), '[|\n\r]')"

ALL_NESTED_SETS = f"""
    {_walk(_HAS_NO_DELIMITERS, "TOTAL")}
    SELECT row_id, version_no, nullif(node, '') AS child, parent,
           coalesce(left_no, 1) AS left_no, coalesce(right_no, 1) AS right_no
    FROM listed LEFT JOIN numbered USING (version_no, node)
"""

TRADE_ROLLUP_BY_NODE = f"""
    {_walk(_IS_CURRENT, "TOTAL")}
    SELECT node, count(trade_id) FILTER (descendant = node) AS own_trades,
           count(trade_id) AS total_trades, coalesce(sum(usd_amount), 0) AS total_usd
    FROM lineage LEFT JOIN trades ON segment_key = descendant
    GROUP BY node
"""

NODE_VALIDATION_RESULTS = f"""
    WITH RECURSIVE taken AS (SELECT * FROM segments), {_NODES},
    ends AS (
        SELECT n.version_no, n.node,
               CASE WHEN 'TOTAL' IN (n.node, n.parent) THEN 'ok'
                    WHEN n.parent IS NULL THEN 'other_root'
                    WHEN p.node IS NULL THEN 'missing_parent' END AS fate
        FROM nodes n LEFT JOIN nodes p ON p.version_no = n.version_no AND p.node = n.parent
    ), fates AS (
        SELECT * FROM ends WHERE fate IS NOT NULL
        UNION
        SELECT n.version_no, n.node, f.fate
        FROM fates f JOIN nodes n ON n.version_no = f.version_no AND n.parent = f.node
        WHERE n.node <> 'TOTAL'
    )
    SELECT version_no, node, listings, parent_count, coalesce(fate, 'cycle') AS fate
    FROM nodes LEFT JOIN fates USING (version_no, node)
"""
