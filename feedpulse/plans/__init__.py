"""Table maintenance and scheduled builds."""
