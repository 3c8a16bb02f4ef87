SELECT unnest(generate_series(DATE '2017-01-01', DATE '2020-03-15', INTERVAL 1 DAY))::DATE
    AS calendar_day
