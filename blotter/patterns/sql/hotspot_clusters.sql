-- The dense cells of the map with the cluster that each belongs to.
WITH
    cells AS (
        SELECT
            floor(floor(x_coordinate) / 2000)::BIGINT AS cell_x,
            floor(floor(y_coordinate) / 2000)::BIGINT AS cell_y,
            count(*) AS incidents
        FROM $valid_rows
        WHERE x_coordinate != 0 AND y_coordinate != 0
        GROUP BY ALL
    ),
    nodes AS MATERIALIZED (
        SELECT *, [cell_x, cell_y] AS node FROM cells QUALIFY incidents >= 2 * avg(incidents) OVER ()
    ),
    links AS MATERIALIZED (
        SELECT one.node, other.node AS neighbor
        FROM nodes AS one, nodes AS other
        WHERE abs(one.cell_x - other.cell_x) <= 1 AND abs(one.cell_y - other.cell_y) <= 1
    )
SELECT
    cell_x, cell_y, incidents,
    component[1] AS cluster_x,
    component[2] AS cluster_y,
    count(*) OVER area AS cluster_cells,
    (sum(incidents) OVER area)::BIGINT AS cluster_incidents
FROM nodes JOIN $components USING (node)
WINDOW area AS (PARTITION BY component)
