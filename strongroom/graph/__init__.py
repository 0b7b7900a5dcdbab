"""Jobs on the customer identity graph and the customer-merchant payment graph."""
