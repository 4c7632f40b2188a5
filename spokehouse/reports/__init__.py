"""Standard sales, product and customer reports, available as functions and as ad-hoc SQL."""
