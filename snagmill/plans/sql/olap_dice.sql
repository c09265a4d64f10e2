-- uses: health_mart
SELECT * FROM health_mart
WHERE facility IN ('Quillmere Computing Lab', 'Tarnovel Circuits Lab')
  AND category IN ('Network', 'Lab Equipment') AND time_band IN ('10-12', '12-2')
