-- 3G-to-3G relations of the first vendor resolved by rebuilding the target's distinguished name.
WITH cur AS (
  SELECT DISTINCT load_id, vendor, format, filename, dump_time, mo, params,
    CASE WHEN format = 'gexport' THEN replace(regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(mo,
      '_(BSC6900GSM|BSC6900UMTS|BSC6900GU|BSC6910GSM|BSC6910UMTS|BSC6910GU|BTS3900|PICOBTS3900|BTS3911B|PICOBTS3911B|MICROBTS3900|MICROBTS3911B)', '', 'gi'),
      'BSC69[01]0(GSM|UMTS)Function', 'FUNCTION', 'gi'), 'BSC69[01]0Equipment', 'EQUIPMENT', 'gi')),
      '(_MSCSERVER|_ENODEB)$', ''), '3900', '') ELSE mo END AS cls
  FROM mo_records WHERE load_id IN (SELECT load_id FROM cm_loads WHERE is_current_load)
),
r AS (SELECT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_id')[1].value), ''), '####') AS root, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####') AS source_node, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####') AS source_cell,
             nullif(nullif(trim(list_filter(params, lambda p: p.name = 'adjacentCell')[1].value), ''), '####') AS adjacent FROM cur WHERE vendor = 'ERICSSON' AND cls = 'UtranRelation'),
t AS (SELECT load_id, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'SubNetwork_2_id')[1].value), ''), '####') AS s2, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'MeContext_id')[1].value), ''), '####') AS me, nullif(nullif(trim(list_filter(params, lambda p: p.name = 'UtranCell_id')[1].value), ''), '####') AS cell
      FROM cur WHERE vendor = 'ERICSSON' AND cls = 'UtranCell')
SELECT DISTINCT 'ERICSSON' AS source_vendor, 'UMTS' AS source_technology, r.source_node, r.source_cell,
       'UMTS' AS target_technology, t.cell AS target_cell
FROM r JOIN t ON t.load_id = r.load_id
 AND r.adjacent = 'SubNetwork=' || r.root || ',SubNetwork=' || t.s2 || ',MeContext=' || t.me || ',ManagedElement=1,RncFunction=1,UtranCell=' || t.cell
WHERE r.source_cell IS NOT NULL AND t.cell IS NOT NULL
