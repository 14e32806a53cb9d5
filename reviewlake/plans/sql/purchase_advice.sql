SELECT asin,
  CASE quality_band
    WHEN 'bad_product' THEN '⚠ Avoid or investigate before purchasing. High complaint volume detected.'
    WHEN 'mid_product' THEN '⚡ Review complaint topics before deciding. Mixed user experience reported.'
    WHEN 'good_product' THEN '✓ Generally reliable. Complaint rate is low.' ELSE '' END AS recommendation,
  CASE quality_band
    WHEN 'bad_product' THEN '⚠ Avoid — high complaint volume.'
    WHEN 'mid_product' THEN '⚡ Mixed experience — review before purchasing.'
    WHEN 'good_product' THEN '✓ Generally reliable.' ELSE '' END AS short_recommendation
FROM N
