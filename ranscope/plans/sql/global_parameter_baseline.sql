-- Network-wide most common value per vendor, technology, class and parameter.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
obj AS (
  SELECT r.*, c.technology, row_number() OVER () AS oid FROM cur r
  JOIN (SELECT DISTINCT vendor, technology, mo FROM process_config WHERE process) c ON c.vendor = r.vendor AND c.mo = r.mo
),
ent AS (SELECT oid, vendor, technology, filename, mo, unnest(params) AS e, generate_subscripts(params, 1) AS pos FROM obj),
long AS (
  SELECT vendor, technology, filename, mo, e.name AS parameter, nullif(nullif(trim(e.value), ''), '####') AS value
  FROM ent
  WHERE upper(e.name) NOT IN ('LOADID', 'VARDATE', 'DATETIME', 'REGION', 'NENAME', 'CELLID', 'ID', 'FILENAME', 'TECHNOLOGY', 'VENDOR', 'VERSION', 'NETYPE', 'CELLNAME')
    AND NOT EXISTS (SELECT 1 FROM parameter_ignore_list i WHERE i.mo = ent.mo AND i.parameter = e.name)
  QUALIFY row_number() OVER (PARTITION BY oid, e.name ORDER BY pos) = 1
),
cnt AS (SELECT vendor, technology, mo, parameter, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT vendor, technology, mo, parameter, value AS bvalue, n AS occurrence, sum(n) OVER (PARTITION BY vendor, technology, mo, parameter) AS total
FROM cnt QUALIFY row_number() OVER (PARTITION BY vendor, technology, mo, parameter ORDER BY n DESC, value ASC) = 1
