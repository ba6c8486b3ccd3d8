"""Models trained on historical retail data: ratings, customer segmentation and demand."""
