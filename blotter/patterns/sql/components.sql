-- Each of `nodes` with the lowest node that it reaches over `links`, which run both ways.
WITH RECURSIVE reached (node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT neighbor, origin FROM reached JOIN links USING (node) WHERE origin < neighbor
)
SELECT node, min(origin) AS component FROM reached GROUP BY node
