SELECT link_id, name, url, size_class
FROM company_links
WHERE industry = 'IT・통신' AND province = '경기' AND city = '성남시'
  AND size_class IN ('대기업', '중견기업', '중소기업')
