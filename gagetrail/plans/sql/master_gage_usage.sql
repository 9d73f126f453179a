SELECT NULLIF(trim(sn_gage_used_to_cal, {WS}), '') AS sn_gage_used_to_cal, count(*) AS events,
       count(DISTINCT gage_id) AS gages, min(date_calibrated) AS first_date, max(date_calibrated) AS last_date
  FROM calibration_events
 WHERE NULLIF(trim(sn_gage_used_to_cal, {WS}), '') IS NOT NULL
 GROUP BY 1
