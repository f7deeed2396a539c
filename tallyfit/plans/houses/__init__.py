"""House sales: loading, cleaning, exploratory analysis and seven types of price model."""
