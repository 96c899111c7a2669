SELECT datetime_id AS "Date",
  max(CASE WHEN company_id = 'ORVL' THEN price END) AS ORVALIS,
  max(CASE WHEN company_id = 'BQTX' THEN price END) AS BRIQTEX,
  max(CASE WHEN company_id = 'NMBZ' THEN price END) AS NIMBRAZ,
  max(CASE WHEN company_id = 'KLOQ' THEN price END) AS KALOQ,
  max(CASE WHEN company_id = 'VYNX' THEN price END) AS VYNTARA,
  max(CASE WHEN company_id = 'QZLA' THEN price END) AS QUAZELLA,
  max(CASE WHEN company_id = 'TRMQ' THEN price END) AS TERMAQ,
  max(CASE WHEN company_id = 'PLDZ' THEN price END) AS PALUDEN,
  max(CASE WHEN company_id = 'XYVO' THEN price END) AS XYVORA,
  max(CASE WHEN company_id = 'HULQ' THEN price END) AS HULQUIN,
  max(CASE WHEN company_id = 'GRBZ' THEN price END) AS GARBEZ
FROM (SELECT dc.company_id, strftime(b."Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(b."Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(b."Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, b."Close" AS price FROM bars b JOIN (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) dc ON b.symbol = dc.company_id WHERE b."Date" IS NOT NULL) GROUP BY datetime_id
