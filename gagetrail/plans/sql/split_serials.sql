WITH given AS (
  SELECT serial_number, 0 AS known FROM (SELECT DISTINCT _file, _row, serial_number FROM calibration_rows)
  UNION ALL SELECT serial_number, 0 FROM history_payloads
  UNION ALL SELECT serial_number, 0 FROM current_gages
  UNION ALL SELECT serial_number, 1 FROM gage_registry),
stripped AS (SELECT trim(serial_number, {WS}) AS spelling, known FROM given)
SELECT lower(spelling) AS serial, list_sort(list(DISTINCT spelling)) AS spellings, count(*) AS records,
       count(DISTINCT CASE WHEN known = 1 THEN spelling END) AS registered
  FROM stripped WHERE spelling <> ''
 GROUP BY 1 HAVING count(DISTINCT spelling) > 1
