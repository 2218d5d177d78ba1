-- Attributes of the enabled baseline classes that take part in the baseline.
WITH cls AS (SELECT DISTINCT vendor, technology, mo FROM process_config WHERE process),
names AS (SELECT DISTINCT r.vendor, r.mo, e.name AS parameter
          FROM mo_records r, unnest(r.params) AS u(e)
          WHERE EXISTS (SELECT 1 FROM cls WHERE cls.vendor = r.vendor AND cls.mo = r.mo))
SELECT c.vendor, c.technology, c.mo, n.parameter FROM names n JOIN cls c ON c.vendor = n.vendor AND c.mo = n.mo
WHERE n.parameter IS NOT NULL AND upper(n.parameter) NOT IN ('LOADID', 'VARDATE', 'DATETIME', 'REGION', 'NENAME', 'CELLID', 'ID', 'FILENAME', 'TECHNOLOGY', 'VENDOR', 'VERSION', 'NETYPE', 'CELLNAME')
  AND NOT EXISTS (SELECT 1 FROM parameter_ignore_list i WHERE i.mo = n.mo AND i.parameter = n.parameter)
