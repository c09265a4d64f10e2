-- uses: clean_reports
SELECT facility,
    count(*) FILTER (time_band = '8-10') AS band_8_10, count(*) FILTER (time_band = '10-12') AS band_10_12,
    count(*) FILTER (time_band = '12-2') AS band_12_2, count(*) FILTER (time_band = '2-4') AS band_2_4
FROM clean_reports GROUP BY ALL
