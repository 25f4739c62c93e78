SELECT id, {split_name} AS split FROM properties_2017
