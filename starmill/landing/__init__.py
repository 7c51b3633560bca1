"""Landing zone: store delivered files unmodified in audited batches and promote them to the load set."""
