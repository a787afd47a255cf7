"""DataFrame-to-DataFrame steps shared by the views and jobs."""
