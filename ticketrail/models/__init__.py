"""Statistical estimates and predictions of service times, delays and demand."""
