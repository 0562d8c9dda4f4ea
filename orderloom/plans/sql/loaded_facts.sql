-- The facts after a load: fact_merge, with the loaded dimensions in place of the stored ones.
WITH d_craftsman AS {loaded_craftsmen}, d_product AS {loaded_products}, d_customer AS {loaded_customers}
SELECT * FROM {fact_merge}
