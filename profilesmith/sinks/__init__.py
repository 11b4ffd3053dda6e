"""Publishing to ``dt``-partitioned catalog tables, retention and exports."""
