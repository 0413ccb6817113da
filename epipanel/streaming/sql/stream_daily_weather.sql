-- Once all readings have arrived, the streamed days are those of the batch job.
-- uses: daily_weather
SELECT * FROM daily_weather
