"""Sales analytics over the published tables. Amounts are summed without currency conversion by default."""
