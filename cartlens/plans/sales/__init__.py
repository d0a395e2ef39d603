"""Sales order-line fact table, weekly and monthly report, and derived trends."""
