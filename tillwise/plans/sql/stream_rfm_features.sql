SELECT * FROM $rfm_features
