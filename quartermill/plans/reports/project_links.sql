-- uses: ordered_links
SELECT * EXCLUDE (contracted, ended, valor_total, link_order)
FROM ordered_links
