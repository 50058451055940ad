"""DataFrame plans over the stores and feeds: report sections, analytics and load runs."""
