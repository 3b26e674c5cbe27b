-- Raw rows whose epoch-second time falls on yesterday in UTC.
SELECT * FROM raw_readings WHERE CAST(make_timestamp(observation_time * 1000000) AS DATE) = current_date - 1
