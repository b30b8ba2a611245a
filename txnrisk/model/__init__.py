"""The fraud model: encoding, training, storage, scoring and evaluation."""
