"""Models that estimate missing values and flag anomalous records. Outputs are advisory; stored values never change."""
