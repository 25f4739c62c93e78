WITH numbers AS ({roll_numbers})
{described_numbers}
