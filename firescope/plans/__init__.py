"""Jobs: each public function builds one report table from raw tables."""
