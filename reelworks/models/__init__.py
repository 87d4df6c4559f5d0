"""Models trained on the catalogue: missing value imputation, segmentation and film similarity."""
