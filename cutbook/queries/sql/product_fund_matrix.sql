-- uses: live
SELECT
    product,
    count(*) FILTER (fund = 'renta fija') AS renta_fija,
    count(*) FILTER (fund = 'renta variable') AS renta_variable,
    count(*) FILTER (fund = 'mixto') AS mixto,
    count(*) FILTER (fund = 'liquidez') AS liquidez,
    count(*) FILTER (fund = 'inmobiliario') AS inmobiliario,
    count(*) FILTER (fund = 'dólar global') AS dolar_global,
    count(*) FILTER (fund = 'energía limpia') AS energia_limpia,
    count(*) FILTER (fund = 'pequeñas empresas') AS pequenas_empresas,
    count(*) FILTER (fund NOT IN ('renta fija', 'renta variable', 'mixto', 'liquidez',
        'inmobiliario', 'dólar global', 'energía limpia', 'pequeñas empresas')) AS other_fund,
    count(*) FILTER (fund IS NULL) AS no_fund
FROM live
GROUP BY product
