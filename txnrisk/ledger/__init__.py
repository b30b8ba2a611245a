"""Operations on the labelled ledger: profiling, cleaning, class balancing and account analysis."""
