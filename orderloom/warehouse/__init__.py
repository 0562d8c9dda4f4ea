"""The star schema: three dimensions merged by natural key, and the order fact table that references them."""
