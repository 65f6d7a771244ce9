"""Machine learning models trained on wiki pages, film credits and the search log."""
