"""Models for daily flow, pump failures and delivery delay, and the jobs that train and evaluate them."""
