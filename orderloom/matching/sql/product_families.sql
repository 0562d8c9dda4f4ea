WITH RECURSIVE
holds AS (
    SELECT DISTINCT
        struct_pack(source, product_id) AS listing,
        CASE WHEN product_name IS NOT NULL AND product_price IS NOT NULL
            THEN dense_rank() OVER (ORDER BY product_name, product_description, product_price)
        END AS link
    FROM {delivered_rows}
    WHERE product_id IS NOT NULL
),
-- In each step, every listing learns the smallest that the other holders of one of its links have just learned.
reach(listing, reached) AS (
    SELECT listing, listing FROM holds
    UNION
    SELECT listing, smallest
    FROM (SELECT link, min(reached) AS smallest FROM reach JOIN holds USING (listing) GROUP BY link)
    JOIN holds USING (link)
),
families AS (SELECT listing, min(reached) AS smallest FROM reach GROUP BY listing)
SELECT
    listing.source AS source, listing.product_id AS product_id,
    smallest.source AS family_source, smallest.product_id AS family_product_id,
    count(*) OVER (PARTITION BY smallest) AS family_size
FROM families
