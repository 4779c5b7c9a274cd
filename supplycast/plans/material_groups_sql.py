"""DuckDB SQL equivalents of the material grouping jobs."""

MATERIAL_SIMILARITY = """
    WITH links AS (SELECT DISTINCT rm_id, supplier_id FROM receivals WHERE rm_id NOTNULL AND supplier_id NOTNULL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY rm_id) AS n FROM links)
    SELECT a.rm_id AS rm_id_a, b.rm_id AS rm_id_b, a.n AS n_suppliers_a, b.n AS n_suppliers_b, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS similarity
    FROM sized a JOIN sized b ON a.supplier_id = b.supplier_id AND a.rm_id < b.rm_id
    GROUP BY a.rm_id, b.rm_id, a.n, b.n HAVING similarity >= 0.5"""
