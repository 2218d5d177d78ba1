-- 2G external cell definitions of the first vendor, linked to the real cell when one exists.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
names AS (SELECT DISTINCT technology, name FROM (
  SELECT 'GSM' AS technology, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####') AS name FROM cur WHERE vendor = 'ERICSSON' AND cls = 'INTERNAL_CELL'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'GCELL'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'GsmCell'
  UNION ALL SELECT 'GSM', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'BTS'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####') FROM cur WHERE vendor = 'ERICSSON' AND cls = 'UtranCell'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'UCELL'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'UtranCellFDD'
  UNION ALL SELECT 'UMTS', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'WCEL'
  UNION ALL SELECT 'LTE', coalesce(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'EUtranCellFDD_id')[1].value), ''), '####')) FROM cur WHERE vendor = 'ERICSSON' AND cls = 'EUtranCellFDD'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELLNAME')[1].value), ''), '####') FROM cur WHERE vendor = 'HUAWEI' AND cls = 'CELL'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'userLabel')[1].value), ''), '####') FROM cur WHERE vendor = 'ZTE' AND cls = 'EUtranCellFDD'
  UNION ALL SELECT 'LTE', nullif(nullif(trim(list_filter(params, lambda p: p.name = 'name')[1].value), ''), '####') || '(' || nullif(nullif(trim(list_filter(params, lambda p: p.name = 'eutraCelId')[1].value), ''), '####') || ')' FROM cur WHERE vendor = 'NOKIA' AND cls = 'LNCEL'
) WHERE name IS NOT NULL),
d AS (
  SELECT nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BSC_NAME')[1].value), ''), '####') AS owner_node, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CELL_NAME')[1].value), ''), '####') AS name, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MCC')[1].value), ''), '####') AS mcc, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MNC')[1].value), ''), '####') AS mnc, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'LAC')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'LAC')[1].value), ''), '####') AS INTEGER) END AS lac, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CI')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'CI')[1].value), ''), '####') AS INTEGER) END AS ci,
         CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BCCHNO')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BCCHNO')[1].value), ''), '####') AS INTEGER) END AS bcch, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NCC')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'NCC')[1].value), ''), '####') AS INTEGER) END AS ncc, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BCC')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'BCC')[1].value), ''), '####') AS INTEGER) END AS bcc FROM cur WHERE vendor = 'ERICSSON' AND cls = 'EXTERNAL_CELL'
  UNION ALL
  SELECT nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ExternalGsmCell_id')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'mcc')[1].value), ''), '####'), nullif(nullif(trim(list_filter(params, lambda p: p.name = 'mnc')[1].value), ''), '####'), CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'lac')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'lac')[1].value), ''), '####') AS INTEGER) END, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellIdentity')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'cellIdentity')[1].value), ''), '####') AS INTEGER) END,
         CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'bcchFrequency')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'bcchFrequency')[1].value), ''), '####') AS INTEGER) END, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ncc')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'ncc')[1].value), ''), '####') AS INTEGER) END, CASE WHEN regexp_full_match(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'bcc')[1].value), ''), '####'), '[+-]?[0-9]+') THEN try_cast(nullif(nullif(trim(list_filter(params, lambda p: p.name = 'bcc')[1].value), ''), '####') AS INTEGER) END FROM cur WHERE vendor = 'ERICSSON' AND cls = 'ExternalGsmCell'
)
SELECT owner_node, d.name, min(mcc) AS mcc, min(mnc) AS mnc, lac, ci,
       min(CASE WHEN n.name IS NOT NULL THEN d.name END) AS matched_cell, min(bcch) AS bcch, min(ncc) AS ncc, min(bcc) AS bcc
FROM d LEFT JOIN names n ON n.technology = 'GSM' AND n.name = d.name
GROUP BY owner_node, d.name, lac, ci
