"""Models trained on payment history: scores, segments, default rates and the loss provision."""
