SELECT _file, reason, count(*) AS "rows"
  FROM (SELECT _file, unnest(errors) AS reason FROM {IMPORT_BATCH})
 GROUP BY _file, reason
