-- Distinct parameter values that differ from their scope's baseline value.
WITH
rows_c AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params, CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
obj_c AS (
  SELECT r.*, c.technology, row_number() OVER () AS oid,
         CASE WHEN r.vendor = 'ERICSSON' AND c.technology = 'GSM' THEN nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BSC_NAME')[1].value), ''), '####')
              WHEN r.vendor IN ('ERICSSON', 'ZTE') THEN nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') END AS own
  FROM rows_c r JOIN (SELECT DISTINCT vendor, technology, mo FROM process_config
                       WHERE process AND vendor IN ('ERICSSON', 'HUAWEI', 'ZTE')) c
    ON c.vendor = r.vendor AND c.mo = r.cls
),
ent_c AS (
  SELECT oid, vendor, technology, load_id, filename, dump_time, cls, own,
         unnest(params) AS e, generate_subscripts(params, 1) AS pos FROM obj_c
),
long_c AS (
  SELECT vendor, technology, load_id, filename, dump_time, cls AS mo, own, e.name AS parameter,
         nullif(nullif(trim(e.value), ''), '####') AS value
  FROM ent_c
  WHERE upper(e.name) NOT IN ('LOADID', 'VARDATE', 'DATETIME', 'REGION', 'NENAME', 'CELLID', 'ID', 'FILENAME', 'TECHNOLOGY', 'VENDOR', 'VERSION', 'NETYPE', 'CELLNAME')
    AND NOT EXISTS (SELECT 1 FROM parameter_ignore_list i WHERE i.mo = ent_c.cls AND i.parameter = e.name)
  QUALIFY row_number() OVER (PARTITION BY oid, e.name ORDER BY pos) = 1
),
hw_c AS (
  SELECT DISTINCT load_id, filename, t.technology, nename FROM (
    SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SYSOBJECTID')[1].value), ''), '####') AS nename, ['GSM', 'UMTS'] AS techs FROM rows_c WHERE vendor = 'HUAWEI' AND cls = 'SYS'
    UNION ALL
    SELECT load_id, filename, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'TAC')[1].value), ''), '####'), ['LTE'] FROM rows_c WHERE vendor = 'HUAWEI' AND cls = 'CNOPERATORTA'
  ) s, unnest(s.techs) AS t(technology) WHERE nename IS NOT NULL
),
scoped_c AS (
  SELECT vendor, technology, own AS nename, mo, parameter, value, dump_time FROM long_c WHERE vendor <> 'HUAWEI'
  UNION ALL
  SELECT l.vendor, l.technology, h.nename, l.mo, l.parameter, l.value, l.dump_time
  FROM long_c l JOIN hw_c h ON h.load_id = l.load_id AND h.filename = l.filename AND h.technology = l.technology
  WHERE l.vendor = 'HUAWEI'
),
counts_c AS (
  SELECT vendor, nename, mo, parameter, value AS pvalue, count(*) AS occurrence, max(dump_time) AS date_time
  FROM scoped_c WHERE value IS NOT NULL AND nename IS NOT NULL
  GROUP BY vendor, nename, mo, parameter, value
),
base_c AS (
  SELECT vendor, nename, mo, parameter,
         max(date_time) AS date_time
  FROM counts_c GROUP BY vendor, nename, mo, parameter
),
mode_c AS (
  SELECT vendor, nename, mo, parameter, pvalue AS bvalue, occurrence FROM counts_c
  QUALIFY row_number() OVER (PARTITION BY vendor, nename, mo, parameter ORDER BY occurrence DESC, pvalue ASC) = 1
)
SELECT DISTINCT k.vendor, p.technology, k.nename, k.mo, k.parameter, m.bvalue, k.pvalue AS nvalue
FROM counts_c k JOIN mode_c m USING (vendor, nename, mo, parameter)
JOIN (SELECT DISTINCT vendor, technology, mo FROM process_config WHERE process) p ON p.vendor = k.vendor AND p.mo = k.mo
WHERE k.pvalue <> m.bvalue
