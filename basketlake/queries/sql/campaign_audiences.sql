-- uses: open_opportunities
SELECT recommended_product_id AS product_id, customer_id,
       row_number() OVER (PARTITION BY recommended_product_id
                          ORDER BY round(score, 9) DESC, revenue DESC, customer_id)::INT AS audience_rank,
       score, revenue::DOUBLE AS total_revenue, count(*) OVER (PARTITION BY recommended_product_id) AS audience_size
FROM open_opportunities JOIN (SELECT customer_id, coalesce(sum(revenue), 0) AS revenue FROM sale_lines
                              GROUP BY 1) USING (customer_id)
QUALIFY audience_rank <= 20
