"""Domain jobs: each public function builds one result from the input tables."""
